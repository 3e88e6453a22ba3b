-- Sales, profit, margin, order value and late rate per category name.
WITH
-- include: current_star
, t AS (
    SELECT c.category_name, sum(f.sales) AS sales, sum(f.order_item_profit) AS profit,
        CAST(sum(f.sales) * 100 AS HUGEINT) AS sc, CAST(sum(f.order_item_profit) * 100 AS HUGEINT) AS pc,
        CAST(count(DISTINCT f.order_id) AS HUGEINT) AS orders,
        CAST(sum(f.late) AS HUGEINT) AS late, CAST(count(*) AS HUGEINT) AS n
    FROM fact f JOIN dim_category c ON f.category_id = c.category_id
    GROUP BY c.category_name
)
SELECT category_name, CAST(round(sales, 0) AS DOUBLE) AS sales, CAST(round(profit, 0) AS DOUBLE) AS profit,
    CASE WHEN sc <> 0 THEN sign(pc) * sign(sc) * ((2 * abs(pc) * 1000 + abs(sc)) // (2 * abs(sc))) / 10 END AS net_margin_pct,
    CASE WHEN orders > 0 THEN sign(sc) * ((2 * abs(sc) + 100 * orders) // (200 * orders)) END AS avg_order_value,
    (2 * late * 1000 + n) // (2 * n) / 10 AS late_rate_pct
FROM t
