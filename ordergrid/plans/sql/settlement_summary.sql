-- Order value and orders settled, stuck in the pipeline and lost.
WITH
-- include: current_star
, l AS (
    SELECT coalesce(b.pipeline_bucket, 'Lost') AS pipeline_bucket, f.order_id, f.sales
    FROM fact f JOIN dim_order o ON f.order_id = o.order_id LEFT JOIN status_buckets b ON o.order_status = b.order_status
)
SELECT pipeline_bucket, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, sum(sales) AS order_value,
    sum(sales) / sum(sum(sales)) OVER () AS value_share
FROM l GROUP BY pipeline_bucket
