-- Control totals of the fact built from every export row.
WITH
-- include: export_star
SELECT CAST(count(*) AS BIGINT) AS fact_rows, sum(sales) AS total_sales, sum(order_item_profit) AS total_profit,
    sum(order_item_discount) AS total_discount, CAST(sum(order_item_quantity) AS BIGINT) AS total_quantity,
    avg(late_delivery_risk) AS late_rate, avg(days_shipping_scheduled) AS avg_promised_days,
    avg(days_shipping_real) AS avg_actual_days
FROM fact
