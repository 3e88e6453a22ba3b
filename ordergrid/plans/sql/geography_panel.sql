-- Late rate per market and destination country, plus one row per market.
WITH
-- include: current_star
, l AS (SELECT o.market, o.order_country, f.late FROM fact f LEFT JOIN dim_order o ON f.order_id = o.order_id)
SELECT 'country' AS level, market, order_country, CAST(count(*) AS BIGINT) AS lines, sum(late) / count(*) AS late_rate
FROM l GROUP BY market, order_country
UNION ALL
SELECT 'market', market, NULL, count(*), sum(late) / count(*) FROM l GROUP BY market
