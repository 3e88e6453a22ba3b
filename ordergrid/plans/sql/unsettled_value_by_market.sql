-- Sales stuck in the pipeline per market and order year.
WITH
-- include: current_star
, l AS (
    SELECT o.market, CAST(year(o.order_date) AS INTEGER) AS year, f.sales, b.pipeline_bucket
    FROM fact f JOIN dim_order o ON f.order_id = o.order_id LEFT JOIN status_buckets b ON o.order_status = b.order_status
)
SELECT market, year, coalesce(sum(sales) FILTER (WHERE pipeline_bucket = 'Stuck in pipeline'), 0) AS unsettled_value,
    sum(sales) AS total_value,
    coalesce(sum(sales) FILTER (WHERE pipeline_bucket = 'Stuck in pipeline'), 0) / nullif(sum(sales), 0) AS unsettled_share
FROM l GROUP BY market, year
