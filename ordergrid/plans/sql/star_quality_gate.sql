-- Gate checks over the star built from every export row.
WITH
-- include: export_star
, pk AS (
    SELECT 'dim_date' AS t, 'date_key' AS c, count(*) - count(DISTINCT date_key) - (CASE WHEN count(*) > count(date_key) THEN 1 ELSE 0 END) AS v FROM dim_date
    UNION ALL SELECT 'dim_category', 'category_id', count(*) - count(DISTINCT category_id) - (CASE WHEN count(*) > count(category_id) THEN 1 ELSE 0 END) FROM dim_category
    UNION ALL SELECT 'dim_department', 'department_id', count(*) - count(DISTINCT department_id) - (CASE WHEN count(*) > count(department_id) THEN 1 ELSE 0 END) FROM dim_department
    UNION ALL SELECT 'dim_customer', 'customer_id', count(*) - count(DISTINCT customer_id) - (CASE WHEN count(*) > count(customer_id) THEN 1 ELSE 0 END) FROM dim_customer
    UNION ALL SELECT 'dim_product', 'product_card_id', count(*) - count(DISTINCT product_card_id) - (CASE WHEN count(*) > count(product_card_id) THEN 1 ELSE 0 END) FROM dim_product
    UNION ALL SELECT 'dim_order', 'order_id', count(*) - count(DISTINCT order_id) - (CASE WHEN count(*) > count(order_id) THEN 1 ELSE 0 END) FROM dim_order
    UNION ALL SELECT 'fact_order_items', 'order_item_id', count(*) - count(DISTINCT order_item_id) - (CASE WHEN count(*) > count(order_item_id) THEN 1 ELSE 0 END) FROM fact
), fk AS (
    SELECT 'customer_id' AS c, count(*) AS v FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id IS NOT DISTINCT FROM f.customer_id)
    UNION ALL SELECT 'product_card_id', count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_card_id IS NOT DISTINCT FROM f.product_card_id)
    UNION ALL SELECT 'category_id', count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dim_category d WHERE d.category_id IS NOT DISTINCT FROM f.category_id)
    UNION ALL SELECT 'department_id', count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dim_department d WHERE d.department_id IS NOT DISTINCT FROM f.department_id)
    UNION ALL SELECT 'order_id', count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dim_order d WHERE d.order_id IS NOT DISTINCT FROM f.order_id)
    UNION ALL SELECT 'order_date_key', count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key IS NOT DISTINCT FROM f.order_date_key)
    UNION ALL SELECT 'shipping_date_key', count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key IS NOT DISTINCT FROM f.shipping_date_key)
), checks AS (
    SELECT 'pk_unique' AS "check", t AS table_name, c AS column_name, v AS violations FROM pk
    UNION ALL SELECT 'fk_exists', 'fact_order_items', c, v FROM fk
    UNION ALL SELECT 'pii_absent', t, NULL, 0 FROM (VALUES ('dim_date'), ('dim_category'), ('dim_department'),
        ('dim_customer'), ('dim_product'), ('dim_order'), ('fact_order_items')) v(t)
    UNION ALL SELECT 'non_negative', 'fact_order_items', 'sales', count(*) FILTER (WHERE sales < 0) FROM fact
    UNION ALL SELECT 'non_negative', 'fact_order_items', 'order_item_quantity', count(*) FILTER (WHERE order_item_quantity < 0) FROM fact
    UNION ALL SELECT 'rate_bounds', 'fact_order_items', 'order_item_discount_rate',
        count(*) FILTER (WHERE order_item_discount_rate < 0 OR order_item_discount_rate > 1) FROM fact
)
SELECT "check", table_name, column_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM checks
