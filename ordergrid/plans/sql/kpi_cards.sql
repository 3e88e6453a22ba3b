-- Headline dashboard cards over the current fact, unrounded.
WITH
-- include: current_star
SELECT 1 - sum(late) / count(*) AS on_time_rate, sum(sales) AS total_sales, sum(order_item_profit) AS total_profit,
    sum(order_item_profit) / nullif(sum(sales), 0) AS net_margin,
    coalesce(sum(sales) FILTER (WHERE late = 1), 0) AS revenue_at_risk,
    count(*) FILTER (WHERE order_item_profit < 0) / count(*) AS pct_lines_at_loss
FROM fact
