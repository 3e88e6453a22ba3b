-- Sales, profit, margin, order value and late rate per category name, unrounded.
WITH
-- include: current_star
SELECT c.category_name, sum(f.sales) AS total_sales, sum(f.order_item_profit) AS total_profit,
    sum(f.order_item_profit) / nullif(sum(f.sales), 0) AS net_margin,
    sum(f.sales) / count(DISTINCT f.order_id) AS avg_order_value, sum(f.late) / count(*) AS late_rate
FROM fact f JOIN dim_category c ON f.category_id = c.category_id
GROUP BY c.category_name
