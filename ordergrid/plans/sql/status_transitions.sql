-- Status changes between consecutive versions (arrival times) of each order.
WITH v AS (
    SELECT order_id, ingest_time, any_value(order_status) AS order_status FROM order_export GROUP BY order_id, ingest_time
), p AS (
    SELECT order_id, lag(order_status) OVER w AS from_status, order_status AS to_status,
        lag(ingest_time) OVER w AS from_time, ingest_time AS to_time
    FROM v WINDOW w AS (PARTITION BY order_id ORDER BY ingest_time)
)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
    avg(epoch_us(to_time) - epoch_us(from_time)) / 86400000000 AS avg_days_between
FROM p WHERE from_time IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
