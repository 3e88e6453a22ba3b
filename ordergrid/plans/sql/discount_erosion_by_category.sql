-- Profit per line and share of lines at a loss per category name and discount band.
WITH
-- include: current_star
, b AS (
    SELECT k.category_name,
        CASE WHEN f.order_item_discount_rate = 0 THEN '0%'
             WHEN f.order_item_discount_rate <= 0.10 THEN '1-10%'
             WHEN f.order_item_discount_rate <= 0.20 THEN '11-20%'
             ELSE '21-25%' END AS discount_band, f.order_item_profit
    FROM fact f JOIN dim_category k ON f.category_id = k.category_id
), t AS (
    SELECT category_name, discount_band, CAST(count(*) AS HUGEINT) AS n,
        CAST(sum(order_item_profit) * 100 AS HUGEINT) AS ps, CAST(count(order_item_profit) AS HUGEINT) AS pn,
        CAST(count(*) FILTER (WHERE order_item_profit < 0) AS HUGEINT) AS loss
    FROM b GROUP BY category_name, discount_band
)
SELECT category_name, discount_band, CAST(n AS BIGINT) AS lines,
    CASE WHEN pn > 0 THEN sign(ps) * ((2 * abs(ps) + pn) // (2 * pn)) / 100 END AS avg_profit_per_line,
    (2 * loss * 1000 + n) // (2 * n) / 10 AS pct_lines_at_loss
FROM t
