-- Sales and sales on late lines per customer segment.
WITH
-- include: current_star
, s AS (
    SELECT c.customer_segment, sum(f.sales) AS total, sum(CASE WHEN f.late = 1 THEN f.sales ELSE 0 END) AS late_sales,
        CAST(sum(f.late) AS HUGEINT) AS late, CAST(count(*) AS HUGEINT) AS n
    FROM fact f JOIN dim_customer c ON f.customer_id = c.customer_id
    GROUP BY c.customer_segment
)
SELECT customer_segment, CAST(round(total, 0) AS DOUBLE) AS total_sales,
    CAST(round(late_sales, 0) AS DOUBLE) AS sales_on_late_orders,
    (2 * late * 1000 + n) // (2 * n) / 10 AS late_pct
FROM s ORDER BY total_sales DESC
