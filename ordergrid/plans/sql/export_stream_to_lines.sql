-- The current version of every line once every row has arrived.
WITH cur AS (
    SELECT * FROM order_export
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingest_time DESC) = 1
)
SELECT order_item_id, order_id, order_status, delivery_status, late_delivery_risk,
    CAST(CAST(sales AS VARCHAR) AS DECIMAL(12,2)) AS sales, ingest_time
FROM cur
