-- How often each candidate copy agrees with its original after rounding half to even.
WITH p AS (
    SELECT count(*) AS n,
        count(*) FILTER (WHERE round_even(sales_per_customer, 2) = round_even(sales, 2)) AS a1,
        count(*) FILTER (WHERE round_even(benefit_per_order, 2) = round_even(order_profit_per_order, 2)) AS a2,
        count(*) FILTER (WHERE product_category_id = category_id) AS a3,
        count(*) FILTER (WHERE order_customer_id = customer_id) AS a4,
        count(*) FILTER (WHERE order_item_cardprod_id = product_card_id) AS a5
    FROM order_export
), s AS (
    SELECT 'sales_per_customer' AS left_column, 'sales' AS right_column, a1 / n AS agree_share FROM p
    UNION ALL SELECT 'benefit_per_order', 'order_profit_per_order', a2 / n FROM p
    UNION ALL SELECT 'product_category_id', 'category_id', a3 / n FROM p
    UNION ALL SELECT 'order_customer_id', 'customer_id', a4 / n FROM p
    UNION ALL SELECT 'order_item_cardprod_id', 'product_card_id', a5 / n FROM p
)
SELECT left_column, right_column, agree_share, agree_share > 0.99 AS dropped FROM s
