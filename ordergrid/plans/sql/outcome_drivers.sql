-- Share of each outcome's variance between the groups of every attribute and pair of attributes.
WITH
-- include: current_star
, l AS (
    SELECT f.order_item_id, [
            {'name': 'shipping_mode', 'value': f.shipping_mode}, {'name': 'payment_type', 'value': payment_type},
            {'name': 'category_id', 'value': CAST(category_id AS VARCHAR)}, {'name': 'product_card_id', 'value': CAST(product_card_id AS VARCHAR)},
            {'name': 'discount_band', 'value': CASE WHEN order_item_discount_rate = 0 THEN '0%' WHEN order_item_discount_rate <= 0.10 THEN '1-10%'
                WHEN order_item_discount_rate <= 0.20 THEN '11-20%' ELSE '21-25%' END},
            {'name': 'weekday', 'value': dayname(try_strptime(CAST(f.order_date_key AS VARCHAR), '%Y%m%d'))},
            {'name': 'market', 'value': market}, {'name': 'customer_segment', 'value': customer_segment}] AS attributes,
        [{'name': 'late', 'hit': late}, {'name': 'loss', 'hit': CAST(coalesce(order_item_profit < 0, false) AS INTEGER)},
            {'name': 'fraud', 'hit': CAST(coalesce(order_status = 'SUSPECTED_FRAUD', false) AS INTEGER)},
            {'name': 'stuck', 'hit': CAST(coalesce(order_status IN (SELECT order_status FROM status_buckets WHERE pipeline_bucket = 'Stuck in pipeline'), false) AS INTEGER)}] AS outcomes
    FROM fact f JOIN dim_order o ON f.order_id = o.order_id JOIN dim_customer c ON f.customer_id = c.customer_id
), a AS (SELECT order_item_id, unnest(attributes) AS a FROM l),
p AS (
    SELECT order_item_id, a.name AS attribute_1, a.value AS value_1, NULL AS attribute_2, NULL AS value_2 FROM a
    UNION ALL
    SELECT x.order_item_id, x.a.name, x.a.value, y.a.name, y.a.value FROM a x JOIN a y ON x.order_item_id = y.order_item_id AND x.a.name < y.a.name
), o AS (SELECT order_item_id, unnest(outcomes) AS o FROM l),
r AS (SELECT o.name AS outcome, avg(o.hit) AS rate, count(*) AS n FROM o GROUP BY ALL),
g AS (
    SELECT o.o.name AS outcome, attribute_1, attribute_2, value_1, value_2, count(*) AS n, avg(o.o.hit) AS rate
    FROM p JOIN o ON p.order_item_id = o.order_item_id GROUP BY ALL
)
SELECT g.outcome, attribute_1, attribute_2, count(*) AS groups,
    CASE WHEN any_value(r.rate) > 0 AND any_value(r.rate) < 1 THEN sum(g.n * (g.rate - r.rate) ** 2) / any_value(r.n * r.rate * (1 - r.rate)) END AS explained
FROM g JOIN r ON g.outcome = r.outcome GROUP BY g.outcome, attribute_1, attribute_2
