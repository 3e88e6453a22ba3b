-- The fact built from every export row, one row per input row.
WITH
-- include: export_star
SELECT order_item_id, order_id, customer_id, product_card_id, category_id, department_id, order_date_key,
    shipping_date_key, payment_type, shipping_mode, delivery_status, order_item_quantity, order_item_product_price,
    order_item_discount, sales, order_item_total, order_item_profit, days_shipping_real, days_shipping_scheduled,
    late_delivery_risk, order_item_discount_rate, order_item_profit_ratio, store_latitude, store_longitude
FROM fact
