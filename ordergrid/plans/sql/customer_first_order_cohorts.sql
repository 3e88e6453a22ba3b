-- Customers by month of first order, returns in later months and late first orders.
WITH
-- include: current_star
, o AS (
    SELECT f.order_id, f.customer_id, max(f.late) AS late, any_value(d.order_date) AS order_date
    FROM fact f JOIN dim_order d ON f.order_id = d.order_id
    WHERE d.order_date IS NOT NULL
    GROUP BY f.order_id, f.customer_id
), firsts AS (
    SELECT customer_id, order_date, late FROM o
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1
), c AS (
    SELECT f.customer_id, year(f.order_date) AS year, month(f.order_date) AS month, f.late = 1 AS first_late,
        max(year(o.order_date) * 12 + month(o.order_date)) > year(f.order_date) * 12 + month(f.order_date) AS returned
    FROM firsts f JOIN o ON o.customer_id = f.customer_id
    GROUP BY f.customer_id, f.order_date, f.late
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS customers,
    CAST(count(*) FILTER (WHERE returned) AS BIGINT) AS returned,
    CAST(count(*) FILTER (WHERE first_late) AS BIGINT) AS first_late,
    CAST(count(*) FILTER (WHERE returned AND first_late) AS BIGINT) AS returned_after_late
FROM c GROUP BY year, month
