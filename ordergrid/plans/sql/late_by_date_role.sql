-- Late lines per month by order date and, separately, by shipping date.
WITH
-- include: current_star
, r AS (
    SELECT order_date_key AS k, 1 AS o, 0 AS s FROM fact WHERE late = 1 AND order_date_key IS NOT NULL
    UNION ALL SELECT shipping_date_key, 0, 1 FROM fact WHERE late = 1 AND shipping_date_key IS NOT NULL
)
SELECT CAST(k // 10000 AS INTEGER) AS year, CAST(k // 100 % 100 AS INTEGER) AS month,
    CAST(sum(o) AS BIGINT) AS late_by_order_date, CAST(sum(s) AS BIGINT) AS late_by_ship_date
FROM r GROUP BY 1, 2
