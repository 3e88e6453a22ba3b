-- Suspected-fraud orders and fraud rate per payment type, per distinct order.
WITH
-- include: current_star
, t AS (
    SELECT f.payment_type, CAST(count(DISTINCT o.order_id) AS HUGEINT) AS orders,
        CAST(count(DISTINCT CASE WHEN o.order_status = 'SUSPECTED_FRAUD' THEN o.order_id END) AS HUGEINT) AS fraud
    FROM fact f JOIN dim_order o ON f.order_id = o.order_id
    GROUP BY f.payment_type
)
SELECT payment_type, CAST(orders AS BIGINT) AS orders, CAST(fraud AS BIGINT) AS fraud_orders,
    (2 * fraud * 10000 + orders) // (2 * orders) / 100 AS fraud_rate_pct
FROM t
