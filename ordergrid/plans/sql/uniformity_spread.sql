-- Late rate, margin and discount per market, segment, category and weekday, with spreads.
WITH
-- include: current_star
, l AS (
    SELECT f.*, o.market, c.customer_segment AS segment, d.day_of_week AS weekday
    FROM fact f LEFT JOIN dim_order o ON f.order_id = o.order_id LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
    LEFT JOIN dim_date d ON f.order_date_key = d.date_key
), s AS (
    SELECT 'market' AS dimension, market AS value, * FROM l WHERE market IS NOT NULL
    UNION ALL SELECT 'segment', segment, * FROM l WHERE segment IS NOT NULL
    UNION ALL SELECT 'category', k.category_name, l.* FROM l JOIN dim_category k ON l.category_id = k.category_id
    WHERE k.category_name IS NOT NULL
    UNION ALL SELECT 'weekday', weekday, * FROM l WHERE weekday IS NOT NULL
), v AS (
    SELECT dimension, value, sum(late) / count(*) AS late_rate, sum(order_item_profit) / sum(sales) AS net_margin,
        avg(order_item_discount_rate) AS avg_discount_rate
    FROM s GROUP BY dimension, value
)
SELECT dimension, 'value' AS kind, value, late_rate, net_margin, avg_discount_rate FROM v
UNION ALL
SELECT dimension, 'spread', NULL, max(late_rate) - min(late_rate), max(net_margin) - min(net_margin),
    max(avg_discount_rate) - min(avg_discount_rate)
FROM v GROUP BY dimension
