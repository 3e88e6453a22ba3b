-- Every month-end snapshot recomputed from the rows that had landed before it.
WITH snapshots AS (
    SELECT unnest(generate_series(date_trunc('month', min(ingest_time)), date_trunc('month', max(ingest_time)), INTERVAL 1 MONTH)) + INTERVAL 1 MONTH AS instant
    FROM order_export
), known AS (
    SELECT instant, e.* FROM snapshots JOIN (
        SELECT DISTINCT order_item_id, order_id, ingest_time, order_status, sales, try_strptime(order_date, '%m/%d/%Y %H:%M') AS ordered FROM order_export
    ) e ON e.ingest_time < instant
    QUALIFY row_number() OVER (PARTITION BY instant, order_item_id ORDER BY ingest_time DESC) = 1
), aged AS (
    SELECT *, datediff('day', ordered, instant) AS age FROM known
    WHERE order_status IN (SELECT order_status FROM status_buckets WHERE pipeline_bucket = 'Stuck in pipeline')
)
SELECT CAST(instant AS DATE) AS snapshot_date, order_status,
    CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' WHEN age > 90 THEN 'over 90' END AS age_band,
    count(DISTINCT order_id) AS orders, CAST(sum(CAST(CAST(sales AS VARCHAR) AS DECIMAL(22,2))) AS DECIMAL(22,2)) AS open_value
FROM aged GROUP BY ALL
