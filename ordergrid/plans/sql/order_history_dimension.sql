-- Every change of an order's attributes, found by comparing its states in the order of their arrival.
WITH
-- include: export_star
, states AS (
    SELECT order_id, ingest_time, order_city, order_state, order_country, order_region, market, order_status, order_ts AS order_date
    FROM clean QUALIFY row_number() OVER (PARTITION BY order_id, ingest_time ORDER BY order_item_id) = 1
), compared AS (
    SELECT *, row_number() OVER w AS place,
        lag(row(order_city, order_state, order_country, order_region, market, order_status, order_date)) OVER w
            IS DISTINCT FROM row(order_city, order_state, order_country, order_region, market, order_status, order_date) AS changed
    FROM states WINDOW w AS (PARTITION BY order_id ORDER BY ingest_time)
)
SELECT order_id, ingest_time AS valid_from, lead(ingest_time) OVER (PARTITION BY order_id ORDER BY ingest_time) AS valid_to,
    order_city, order_state, order_country, order_region, market, order_status, order_date,
    CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS order_date_key
FROM compared WHERE changed OR place = 1
