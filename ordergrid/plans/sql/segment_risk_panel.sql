-- Sales on late lines per customer segment and their share of the segment's sales.
WITH
-- include: current_star
SELECT c.customer_segment, coalesce(sum(f.sales) FILTER (WHERE f.late = 1), 0) AS revenue_at_risk,
    coalesce(sum(f.sales) FILTER (WHERE f.late = 1), 0) / nullif(sum(f.sales), 0) AS revenue_at_risk_share
FROM fact f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.customer_segment
