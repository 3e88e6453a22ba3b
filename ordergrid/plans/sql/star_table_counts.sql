-- Row and column count of each star table built from every export row.
WITH
-- include: export_star
SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS row_count, 9 AS column_count FROM dim_date
UNION ALL SELECT 'dim_category', count(*), 2 FROM dim_category
UNION ALL SELECT 'dim_department', count(*), 2 FROM dim_department
UNION ALL SELECT 'dim_customer', count(*), 6 FROM dim_customer
UNION ALL SELECT 'dim_product', count(*), 5 FROM dim_product
UNION ALL SELECT 'dim_order', count(*), 9 FROM dim_order
UNION ALL SELECT 'fact_order_items', count(*), 24 FROM fact
