-- Orders and suspected-fraud orders per payment type and order day, by each order's latest row.
WITH o AS (
    SELECT * FROM order_export
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_time DESC) = 1
)
SELECT type AS payment_type, CAST(try_strptime(order_date, '%m/%d/%Y %H:%M') AS DATE) AS order_day,
    CAST(count(*) AS BIGINT) AS orders, CAST(count(*) FILTER (WHERE order_status = 'SUSPECTED_FRAUD') AS BIGINT) AS fraud_orders
FROM o GROUP BY 1, 2
