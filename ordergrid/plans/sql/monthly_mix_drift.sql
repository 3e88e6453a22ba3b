-- Each month's counts per value of an attribute against those of all earlier months, with every value known filled in.
WITH
-- include: current_star
, l AS (
    SELECT f.order_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, unnest([
        {'name': 'payment_type', 'value': payment_type}, {'name': 'shipping_mode', 'value': shipping_mode}, {'name': 'delivery_status', 'value': delivery_status},
        {'name': 'category_id', 'value': CAST(category_id AS VARCHAR)}, {'name': 'product_card_id', 'value': CAST(product_card_id AS VARCHAR)},
        {'name': 'discount_band', 'value': CASE WHEN order_item_discount_rate = 0 THEN '0%' WHEN order_item_discount_rate <= 0.10 THEN '1-10%'
            WHEN order_item_discount_rate <= 0.20 THEN '11-20%' ELSE '21-25%' END},
        {'name': 'order_status', 'value': order_status}, {'name': 'market', 'value': market}, {'name': 'customer_segment', 'value': customer_segment}]) AS a
    FROM fact f JOIN dim_order o ON f.order_id = o.order_id JOIN dim_customer c ON f.customer_id = c.customer_id WHERE order_date IS NOT NULL
), counts AS (SELECT order_month, a.name AS attribute, a.value AS value, count(DISTINCT order_id) AS n FROM l GROUP BY ALL),
months AS (SELECT order_month, count(DISTINCT order_id) AS orders FROM l GROUP BY ALL),
both_periods AS (
    SELECT m.order_month, m.orders, c.attribute, c.value,
        CAST(coalesce(sum(c.n) FILTER (WHERE c.order_month = m.order_month), 0) AS DOUBLE) AS a,
        CAST(coalesce(sum(c.n) FILTER (WHERE c.order_month < m.order_month), 0) AS DOUBLE) AS b
    FROM months m JOIN counts c ON c.order_month <= m.order_month GROUP BY ALL
), totals AS (
    SELECT *, sum(a) OVER w AS ta, sum(b) OVER w AS tb FROM both_periods WINDOW w AS (PARTITION BY order_month, attribute)
)
SELECT order_month, attribute, any_value(orders) AS orders, count(*) AS value_count,
    CASE WHEN any_value(tb) > 0 THEN sum(abs(a / ta - b / tb)) / 2 END AS distance,
    CASE WHEN any_value(tb) > 0 THEN sum((a - (a + b) * ta / (ta + tb)) ** 2 / ((a + b) * ta / (ta + tb)) + (b - (a + b) * tb / (ta + tb)) ** 2 / ((a + b) * tb / (ta + tb))) END AS chi_square
FROM totals GROUP BY order_month, attribute
