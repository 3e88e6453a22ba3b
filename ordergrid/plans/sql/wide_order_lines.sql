-- One denormalised row per current fact line (per name of a two-name category id).
WITH
-- include: current_star
SELECT f.order_item_id, f.order_id, f.sales, f.order_item_profit, f.delivery_status, f.shipping_mode, o.market,
    o.order_country, o.order_status, c.customer_segment, p.product_name, k.category_name, o.order_date
FROM fact f LEFT JOIN dim_order o ON f.order_id = o.order_id LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
LEFT JOIN dim_product p ON f.product_card_id = p.product_card_id LEFT JOIN dim_category k ON f.category_id = k.category_id
