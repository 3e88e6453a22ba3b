-- The 100 customers with the most sales on late lines.
WITH
-- include: current_star
, c AS (
    SELECT customer_id, coalesce(sum(sales) FILTER (WHERE late = 1), 0) AS revenue_at_risk, sum(sales) AS total_sales
    FROM fact GROUP BY customer_id
), r AS (
    SELECT *, row_number() OVER (ORDER BY revenue_at_risk DESC, customer_id) AS rank FROM c
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.customer_id, d.customer_segment, r.revenue_at_risk, r.total_sales
FROM r LEFT JOIN dim_customer d ON r.customer_id = d.customer_id WHERE r.rank <= 100
