-- The star's tables over rows `cur`, as CTEs: cleaned lines, fact and six dimensions.
clean AS (
    SELECT *,
        try_strptime(order_date, '%m/%d/%Y %H:%M') AS order_ts,
        try_strptime(shipping_date, '%m/%d/%Y %H:%M') AS ship_ts
    FROM cur
),
fact AS (
    SELECT order_item_id, order_id, customer_id, product_card_id, category_id, department_id,
        CAST(year(order_ts) * 10000 + month(order_ts) * 100 + day(order_ts) AS INTEGER) AS order_date_key,
        CAST(year(ship_ts) * 10000 + month(ship_ts) * 100 + day(ship_ts) AS INTEGER) AS shipping_date_key,
        type AS payment_type, shipping_mode, delivery_status,
        CAST(order_item_quantity AS INTEGER) AS order_item_quantity,
        CAST(CAST(order_item_product_price AS VARCHAR) AS DECIMAL(12,2)) AS order_item_product_price,
        CAST(CAST(order_item_discount AS VARCHAR) AS DECIMAL(12,2)) AS order_item_discount,
        CAST(CAST(sales AS VARCHAR) AS DECIMAL(12,2)) AS sales,
        CAST(CAST(order_item_total AS VARCHAR) AS DECIMAL(12,2)) AS order_item_total,
        CAST(CAST(order_profit_per_order AS VARCHAR) AS DECIMAL(12,2)) AS order_item_profit,
        CAST(days_for_shipping_real AS SMALLINT) AS days_shipping_real,
        CAST(days_for_shipment_scheduled AS SMALLINT) AS days_shipping_scheduled,
        CAST(late_delivery_risk AS SMALLINT) AS late_delivery_risk,
        CAST(CAST(order_item_discount_rate AS VARCHAR) AS DECIMAL(6,4)) AS order_item_discount_rate,
        CAST(CAST(order_item_profit_ratio AS VARCHAR) AS DECIMAL(6,4)) AS order_item_profit_ratio,
        CAST(CAST(latitude AS VARCHAR) AS DECIMAL(9,6)) AS store_latitude,
        CAST(CAST(longitude AS VARCHAR) AS DECIMAL(9,6)) AS store_longitude,
        CASE WHEN delivery_status = 'Late delivery' THEN 1 ELSE 0 END AS late
    FROM clean
),
dim_order AS (
    SELECT order_id, order_city, order_state, order_country, order_region, market, order_status,
        order_ts AS order_date,
        CAST(year(order_ts) * 10000 + month(order_ts) * 100 + day(order_ts) AS INTEGER) AS order_date_key
    FROM clean
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_time, order_item_id) = 1
),
dim_customer AS (
    SELECT customer_id, customer_segment, customer_city, customer_state, customer_country,
        coalesce(CAST(customer_zipcode AS INTEGER), -1) AS customer_zipcode
    FROM clean
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingest_time, order_item_id) = 1
),
dim_product AS (
    SELECT product_card_id, product_name, CAST(CAST(product_price AS VARCHAR) AS DECIMAL(12,2)) AS product_price,
        CAST(product_status AS SMALLINT) AS product_status, category_id
    FROM clean
    QUALIFY row_number() OVER (PARTITION BY product_card_id ORDER BY ingest_time, order_item_id) = 1
),
dim_category AS (SELECT DISTINCT category_id, category_name FROM clean),
dim_department AS (SELECT DISTINCT department_id, department_name FROM clean),
days AS (
    SELECT DISTINCT d AS full_date FROM (
        SELECT CAST(order_ts AS DATE) AS d FROM clean UNION ALL SELECT CAST(ship_ts AS DATE) FROM clean
    ) WHERE d IS NOT NULL
),
dim_date AS (
    SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
        full_date,
        CAST(year(full_date) AS SMALLINT) AS year,
        CAST(quarter(full_date) AS SMALLINT) AS quarter,
        CAST(month(full_date) AS SMALLINT) AS month,
        monthname(full_date) AS month_name,
        CAST(day(full_date) AS SMALLINT) AS day,
        dayname(full_date) AS day_of_week,
        isodow(full_date) >= 6 AS is_weekend
    FROM days
)
