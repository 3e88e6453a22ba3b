-- Lines, late rate and sales per order month, dated through the order dimension.
WITH
-- include: current_star
, m AS (
    SELECT d.year, d.month, CAST(sum(f.late) AS HUGEINT) AS late, CAST(count(*) AS HUGEINT) AS n,
        sum(f.sales) AS sales
    FROM fact f JOIN dim_order o ON f.order_id = o.order_id JOIN dim_date d ON o.order_date_key = d.date_key
    GROUP BY d.year, d.month
)
SELECT year, month, CAST(n AS BIGINT) AS order_lines,
    (2 * late * 1000 + n) // (2 * n) / 10 AS late_rate_pct,
    CAST(round(sales, 0) AS DOUBLE) AS sales
FROM m
