-- The current line table after merging every batch: newest version per line, with its version count.
WITH cur AS (
    SELECT * FROM order_export
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingest_time DESC) = 1
), v AS (
    SELECT order_item_id, count(DISTINCT ingest_time) AS versions FROM order_export GROUP BY order_item_id
)
SELECT c.order_item_id, c.order_id, c.customer_id, c.product_card_id, c.order_status,
    CAST(CAST(c.sales AS VARCHAR) AS DECIMAL(12,2)) AS sales, c.batch_id, c.ingest_time, CAST(v.versions AS BIGINT) AS versions
FROM cur c JOIN v ON c.order_item_id = v.order_item_id
