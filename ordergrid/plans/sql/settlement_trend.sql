-- Settled, stuck and lost order value per order month, with each bucket's share of the month.
WITH
-- include: current_star
, l AS (
    SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
        coalesce(b.pipeline_bucket, 'Lost') AS pipeline_bucket, f.order_id, f.sales
    FROM fact f JOIN dim_order o ON f.order_id = o.order_id LEFT JOIN status_buckets b ON o.order_status = b.order_status
    WHERE o.order_date IS NOT NULL
)
SELECT year, month, pipeline_bucket, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, sum(sales) AS order_value,
    sum(sales) / sum(sum(sales)) OVER (PARTITION BY year, month) AS value_share
FROM l GROUP BY year, month, pipeline_bucket
