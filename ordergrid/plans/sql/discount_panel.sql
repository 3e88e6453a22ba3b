-- Average profit per line by discount band, every line in the denominator.
WITH
-- include: current_star
, b AS (
    SELECT CASE WHEN order_item_discount_rate = 0 THEN '0%'
                WHEN order_item_discount_rate <= 0.10 THEN '1-10%'
                WHEN order_item_discount_rate <= 0.20 THEN '11-20%'
                ELSE '21-25%' END AS discount_band, order_item_profit
    FROM fact
)
SELECT discount_band, CAST(count(*) AS BIGINT) AS lines, sum(order_item_profit) / count(*) AS avg_profit_per_line
FROM b GROUP BY discount_band
