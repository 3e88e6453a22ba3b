-- Order-time features and the late label per current fact line.
WITH
-- include: current_star
SELECT f.order_item_id, CAST(f.late AS INTEGER) AS is_late, f.shipping_mode, o.market, c.customer_segment, k.category_name,
    f.days_shipping_scheduled, f.order_item_quantity, f.order_item_discount_rate, f.order_item_product_price
FROM fact f LEFT JOIN dim_order o ON f.order_id = o.order_id LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN dim_category k ON f.category_id = k.category_id
