-- Orders per order month, low months against the trailing three-month mean, and the usable window.
WITH
-- include: current_star
, m AS (
    SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS orders
    FROM dim_order WHERE order_date IS NOT NULL GROUP BY 1, 2
), t AS (
    SELECT *, avg(orders) OVER (ORDER BY year * 12 + month RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING) AS trailing_mean FROM m
), f AS (
    SELECT *, coalesce(orders < 0.5 * trailing_mean, false) AS low FROM t
)
SELECT year, month, orders, trailing_mean, low,
    max(CAST(low AS INTEGER)) OVER (ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) = 0 AS in_window
FROM f
