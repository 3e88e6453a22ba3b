-- The warehouse's declared rules over the star built from every export row.
WITH
-- include: export_star
, firsts AS (
    SELECT product_price FROM clean
    QUALIFY row_number() OVER (PARTITION BY product_card_id ORDER BY ingest_time, order_item_id) = 1
), r AS (
    SELECT 'not_null' AS rule, 'dim_date' AS table_name, 'date_key' AS column_name, count(*) FILTER (WHERE date_key IS NULL) AS v FROM dim_date
    UNION ALL SELECT 'not_null', 'dim_date', 'full_date', count(*) FILTER (WHERE full_date IS NULL) FROM dim_date
    UNION ALL SELECT 'not_null', 'dim_date', 'year', count(*) FILTER (WHERE year IS NULL) FROM dim_date
    UNION ALL SELECT 'not_null', 'dim_date', 'quarter', count(*) FILTER (WHERE quarter IS NULL) FROM dim_date
    UNION ALL SELECT 'not_null', 'dim_date', 'month', count(*) FILTER (WHERE month IS NULL) FROM dim_date
    UNION ALL SELECT 'not_null', 'dim_date', 'month_name', count(*) FILTER (WHERE month_name IS NULL) FROM dim_date
    UNION ALL SELECT 'not_null', 'dim_date', 'day', count(*) FILTER (WHERE day IS NULL) FROM dim_date
    UNION ALL SELECT 'not_null', 'dim_date', 'day_of_week', count(*) FILTER (WHERE day_of_week IS NULL) FROM dim_date
    UNION ALL SELECT 'not_null', 'dim_date', 'is_weekend', count(*) FILTER (WHERE is_weekend IS NULL) FROM dim_date
    UNION ALL SELECT 'not_null', 'dim_category', 'category_id', count(*) FILTER (WHERE category_id IS NULL) FROM dim_category
    UNION ALL SELECT 'not_null', 'dim_category', 'category_name', count(*) FILTER (WHERE category_name IS NULL) FROM dim_category
    UNION ALL SELECT 'not_null', 'dim_department', 'department_id', count(*) FILTER (WHERE department_id IS NULL) FROM dim_department
    UNION ALL SELECT 'not_null', 'dim_department', 'department_name', count(*) FILTER (WHERE department_name IS NULL) FROM dim_department
    UNION ALL SELECT 'not_null', 'dim_customer', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM dim_customer
    UNION ALL SELECT 'not_null', 'dim_product', 'product_card_id', count(*) FILTER (WHERE product_card_id IS NULL) FROM dim_product
    UNION ALL SELECT 'not_null', 'dim_order', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM dim_order
    UNION ALL SELECT 'not_null', 'fact_order_items', 'order_item_id', count(*) FILTER (WHERE order_item_id IS NULL) FROM fact
    UNION ALL SELECT 'max_length', 'dim_category', 'category_name', count(*) FILTER (WHERE length(category_name) > 100) FROM dim_category
    UNION ALL SELECT 'max_length', 'dim_department', 'department_name', count(*) FILTER (WHERE length(department_name) > 100) FROM dim_department
    UNION ALL SELECT 'max_length', 'dim_customer', 'customer_segment', count(*) FILTER (WHERE length(customer_segment) > 30) FROM dim_customer
    UNION ALL SELECT 'max_length', 'dim_customer', 'customer_city', count(*) FILTER (WHERE length(customer_city) > 100) FROM dim_customer
    UNION ALL SELECT 'max_length', 'dim_customer', 'customer_state', count(*) FILTER (WHERE length(customer_state) > 30) FROM dim_customer
    UNION ALL SELECT 'max_length', 'dim_customer', 'customer_country', count(*) FILTER (WHERE length(customer_country) > 50) FROM dim_customer
    UNION ALL SELECT 'max_length', 'dim_product', 'product_name', count(*) FILTER (WHERE length(product_name) > 200) FROM dim_product
    UNION ALL SELECT 'max_length', 'dim_order', 'order_city', count(*) FILTER (WHERE length(order_city) > 100) FROM dim_order
    UNION ALL SELECT 'max_length', 'dim_order', 'order_state', count(*) FILTER (WHERE length(order_state) > 100) FROM dim_order
    UNION ALL SELECT 'max_length', 'dim_order', 'order_country', count(*) FILTER (WHERE length(order_country) > 100) FROM dim_order
    UNION ALL SELECT 'max_length', 'dim_order', 'order_region', count(*) FILTER (WHERE length(order_region) > 50) FROM dim_order
    UNION ALL SELECT 'max_length', 'dim_order', 'market', count(*) FILTER (WHERE length(market) > 30) FROM dim_order
    UNION ALL SELECT 'max_length', 'dim_order', 'order_status', count(*) FILTER (WHERE length(order_status) > 30) FROM dim_order
    UNION ALL SELECT 'max_length', 'dim_date', 'month_name', count(*) FILTER (WHERE length(month_name) > 12) FROM dim_date
    UNION ALL SELECT 'max_length', 'dim_date', 'day_of_week', count(*) FILTER (WHERE length(day_of_week) > 10) FROM dim_date
    UNION ALL SELECT 'max_length', 'fact_order_items', 'payment_type', count(*) FILTER (WHERE length(payment_type) > 20) FROM fact
    UNION ALL SELECT 'max_length', 'fact_order_items', 'shipping_mode', count(*) FILTER (WHERE length(shipping_mode) > 30) FROM fact
    UNION ALL SELECT 'max_length', 'fact_order_items', 'delivery_status', count(*) FILTER (WHERE length(delivery_status) > 30) FROM fact
    UNION ALL SELECT 'decimal_range', 'fact_order_items', 'order_item_product_price', count(*) FILTER (WHERE abs(order_item_product_price) >= 1e10) FROM clean
    UNION ALL SELECT 'decimal_range', 'fact_order_items', 'order_item_discount', count(*) FILTER (WHERE abs(order_item_discount) >= 1e10) FROM clean
    UNION ALL SELECT 'decimal_range', 'fact_order_items', 'sales', count(*) FILTER (WHERE abs(sales) >= 1e10) FROM clean
    UNION ALL SELECT 'decimal_range', 'fact_order_items', 'order_item_total', count(*) FILTER (WHERE abs(order_item_total) >= 1e10) FROM clean
    UNION ALL SELECT 'decimal_range', 'fact_order_items', 'order_item_profit', count(*) FILTER (WHERE abs(order_profit_per_order) >= 1e10) FROM clean
    UNION ALL SELECT 'decimal_range', 'fact_order_items', 'order_item_discount_rate', count(*) FILTER (WHERE abs(order_item_discount_rate) >= 100) FROM clean
    UNION ALL SELECT 'decimal_range', 'fact_order_items', 'order_item_profit_ratio', count(*) FILTER (WHERE abs(order_item_profit_ratio) >= 100) FROM clean
    UNION ALL SELECT 'decimal_range', 'fact_order_items', 'store_latitude', count(*) FILTER (WHERE abs(latitude) >= 1000) FROM clean
    UNION ALL SELECT 'decimal_range', 'fact_order_items', 'store_longitude', count(*) FILTER (WHERE abs(longitude) >= 1000) FROM clean
    UNION ALL SELECT 'decimal_range', 'dim_product', 'product_price', count(*) FILTER (WHERE abs(product_price) >= 1e10) FROM firsts
    UNION ALL SELECT 'reference', 'dim_product', 'category_id', count(*) FROM dim_product p
        WHERE p.category_id IS NOT NULL AND p.category_id NOT IN (SELECT category_id FROM dim_category WHERE category_id IS NOT NULL)
    UNION ALL SELECT 'reference', 'dim_order', 'order_date_key', count(*) FROM dim_order o
        WHERE o.order_date_key IS NOT NULL AND o.order_date_key NOT IN (SELECT date_key FROM dim_date)
)
SELECT rule, table_name, column_name, CAST(v AS BIGINT) AS violations, v = 0 AS passed FROM r
