-- Dashboard measures for every pair of date level and product level.
WITH
-- include: current_star
, l AS (
    SELECT f.*, order_status = 'SUSPECTED_FRAUD' AS fraud, order_status IN (SELECT order_status FROM status_buckets WHERE pipeline_bucket = 'Stuck in pipeline') AS stuck,
        f.order_date_key // 10000 AS year, f.order_date_key // 100 % 100 AS month, (f.order_date_key // 100 % 100 + 2) // 3 AS quarter
    FROM fact f JOIN dim_order o ON f.order_id = o.order_id
)
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS date_level,
    CASE grouping(department_id, category_id, product_card_id) WHEN 0 THEN 'product' WHEN 1 THEN 'category' WHEN 3 THEN 'department' ELSE 'all' END AS product_level,
    year, quarter, month, department_id, category_id, product_card_id,
    count(DISTINCT order_id) AS orders, CAST(sum(sales) AS DECIMAL(22,2)) AS total_sales, avg(late) AS late_rate,
    avg(days_shipping_real) - avg(days_shipping_scheduled) AS delivery_gap,
    count(DISTINCT order_id) FILTER (WHERE fraud) / count(DISTINCT order_id) AS fraud_rate,
    CAST(coalesce(sum(sales) FILTER (WHERE stuck), 0) AS DECIMAL(22,2)) AS unsettled_value, CAST(sum(sales) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value
FROM l GROUP BY ROLLUP (year, quarter, month), ROLLUP (department_id, category_id, product_card_id)
