-- Products sold, and those whose summed profit is below zero.
WITH
-- include: current_star
, p AS (SELECT product_card_id, sum(order_item_profit) AS profit FROM fact GROUP BY product_card_id)
SELECT CAST(count(*) FILTER (WHERE profit < 0) AS BIGINT) AS loss_making_products,
    CAST(count(product_card_id) AS BIGINT) AS total_products
FROM p
