-- Repeated deliveries per batch: exact repeats, re-sent lines and orders, late arrivals.
WITH d AS (
    SELECT *, count(*) AS copies FROM order_export GROUP BY ALL
), first_seen AS (
    SELECT order_item_id, min(ingest_time) AS first_seen FROM order_export GROUP BY order_item_id
), f AS (
    SELECT d.batch_id, d.order_id, d.copies, d.ingest_time > s.first_seen AS resent,
        coalesce(d.ingest_time > try_strptime(d.shipping_date, '%m/%d/%Y %H:%M') + INTERVAL 30 DAY, false) AS late
    FROM d JOIN first_seen s ON d.order_item_id = s.order_item_id
)
SELECT batch_id, CAST(sum(copies) AS BIGINT) AS rows, CAST(sum(copies) - count(*) AS BIGINT) AS exact_repeats,
    CAST(count(*) FILTER (WHERE resent) AS BIGINT) AS resent_rows,
    CAST(count(DISTINCT order_id) FILTER (WHERE resent) AS BIGINT) AS resent_orders,
    CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows
FROM f GROUP BY batch_id
