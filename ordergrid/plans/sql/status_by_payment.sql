-- Orders per (status, payment type), zero rows included, over orders of that payment type.
WITH
-- include: current_star
, l AS (SELECT o.order_status, f.payment_type, f.order_id FROM fact f JOIN dim_order o ON f.order_id = o.order_id),
types AS (SELECT payment_type, count(DISTINCT order_id) AS type_orders FROM l GROUP BY payment_type),
statuses AS (SELECT DISTINCT order_status FROM l),
pairs AS (SELECT order_status, payment_type, count(DISTINCT order_id) AS orders FROM l GROUP BY order_status, payment_type)
SELECT s.order_status, t.payment_type, CAST(coalesce(p.orders, 0) AS BIGINT) AS orders,
    coalesce(p.orders, 0) / t.type_orders AS status_rate
FROM statuses s CROSS JOIN types t
LEFT JOIN pairs p ON p.order_status IS NOT DISTINCT FROM s.order_status AND p.payment_type IS NOT DISTINCT FROM t.payment_type
