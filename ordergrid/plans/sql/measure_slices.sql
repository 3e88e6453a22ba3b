-- Core measures per order year, market, customer segment and shipping mode.
WITH
-- include: current_star
, l AS (
    SELECT CAST(f.order_date_key // 10000 AS INTEGER) AS year, o.market, c.customer_segment, f.*, o.order_status
    FROM fact f LEFT JOIN dim_order o ON f.order_id = o.order_id LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
)
SELECT year, market, customer_segment, shipping_mode,
    CAST(count(*) AS BIGINT) AS order_lines, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
    sum(sales) AS total_sales, sum(order_item_profit) AS total_profit,
    sum(order_item_profit) / nullif(sum(sales), 0) AS net_margin,
    CAST(sum(late) AS BIGINT) AS late_lines, sum(late) / count(*) AS late_rate,
    avg(days_shipping_scheduled) AS avg_promised_days, avg(days_shipping_real) AS avg_actual_days,
    coalesce(sum(sales) FILTER (WHERE late = 1), 0) AS revenue_at_risk,
    CAST(count(*) FILTER (WHERE order_item_profit < 0) AS BIGINT) AS lines_at_loss,
    sum(order_item_discount) AS total_discount, avg(order_item_discount_rate) AS avg_discount_rate,
    CAST(count(DISTINCT order_id) FILTER (WHERE order_status = 'SUSPECTED_FRAUD') AS BIGINT) AS fraud_orders,
    sum(sales) / count(DISTINCT order_id) AS avg_order_value
FROM l GROUP BY year, market, customer_segment, shipping_mode
