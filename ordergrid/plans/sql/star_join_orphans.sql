-- Current fact lines an inner join drops, per link, with their sales.
WITH
-- include: current_star
, o AS (
    SELECT 'customer_id' AS link, sales FROM fact WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'product_card_id', sales FROM fact WHERE product_card_id IS NULL OR product_card_id NOT IN (SELECT product_card_id FROM dim_product WHERE product_card_id IS NOT NULL)
    UNION ALL SELECT 'category_id', sales FROM fact WHERE category_id IS NULL OR category_id NOT IN (SELECT category_id FROM dim_category WHERE category_id IS NOT NULL)
    UNION ALL SELECT 'department_id', sales FROM fact WHERE department_id IS NULL OR department_id NOT IN (SELECT department_id FROM dim_department WHERE department_id IS NOT NULL)
    UNION ALL SELECT 'order_id', sales FROM fact WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM dim_order WHERE order_id IS NOT NULL)
    UNION ALL SELECT 'order_date_key', sales FROM fact WHERE order_date_key IS NULL OR order_date_key NOT IN (SELECT date_key FROM dim_date)
    UNION ALL SELECT 'shipping_date_key', sales FROM fact WHERE shipping_date_key IS NULL OR shipping_date_key NOT IN (SELECT date_key FROM dim_date)
), links AS (
    SELECT * FROM (VALUES ('customer_id'), ('product_card_id'), ('category_id'), ('department_id'), ('order_id'),
        ('order_date_key'), ('shipping_date_key')) v(link)
)
SELECT l.link, CAST(count(o.link) AS BIGINT) AS lines, coalesce(sum(o.sales), 0) AS sales
FROM links l LEFT JOIN o ON l.link = o.link GROUP BY l.link
