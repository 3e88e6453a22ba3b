-- One row per order of the current fact.
WITH
-- include: current_star
SELECT order_id, min(customer_id) AS customer_id, CAST(count(*) AS BIGINT) AS lines,
    CAST(sum(order_item_quantity) AS BIGINT) AS units, sum(sales) AS sales, sum(order_item_profit) AS profit,
    max(late) = 1 AS any_late, coalesce(sum(order_item_profit) < 0, false) AS at_loss
FROM fact GROUP BY order_id
