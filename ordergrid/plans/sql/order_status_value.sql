-- Orders and sales value per order status, with its settlement bucket.
WITH
-- include: current_star
, s AS (
    SELECT o.order_status, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders, sum(f.sales) AS value
    FROM fact f JOIN dim_order o ON f.order_id = o.order_id
    GROUP BY o.order_status
)
SELECT s.order_status, coalesce(b.pipeline_bucket, 'Lost') AS pipeline_bucket, s.orders,
    CAST(round(s.value, 0) AS DOUBLE) AS order_value
FROM s LEFT JOIN status_buckets b ON s.order_status = b.order_status
