-- Loss-making products ranked by total loss.
WITH
-- include: current_star
, p AS (
    SELECT product_card_id, sum(order_item_profit) AS total_profit, CAST(count(*) AS BIGINT) AS lines,
        count(*) FILTER (WHERE order_item_profit < 0) / count(*) AS loss_line_share
    FROM fact GROUP BY product_card_id HAVING sum(order_item_profit) < 0
)
SELECT CAST(row_number() OVER (ORDER BY p.total_profit, p.product_card_id) AS INTEGER) AS rank, p.product_card_id,
    d.product_name, p.total_profit, p.lines, p.loss_line_share
FROM p LEFT JOIN dim_product d ON p.product_card_id = d.product_card_id
