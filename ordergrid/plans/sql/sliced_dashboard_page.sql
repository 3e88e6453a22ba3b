-- All visuals of the dashboard page over the lines that meet five slicers.
WITH
-- include: current_star
, kept AS (
    SELECT f.*, c.customer_segment, strftime(strptime(CAST(f.order_date_key AS VARCHAR), '%Y%m%d'), '%Y-%m') AS month,
        CASE WHEN order_item_discount_rate = 0 THEN '0%' WHEN order_item_discount_rate <= 0.10 THEN '1-10%'
             WHEN order_item_discount_rate <= 0.20 THEN '11-20%' ELSE '21-25%' END AS discount_band
    FROM fact f JOIN dim_order o USING (order_id) JOIN dim_customer c USING (customer_id)
    WHERE f.order_date_key // 10000 IN (2016, 2017) AND o.market IN ('Europe', 'LATAM') AND c.customer_segment IN ('Consumer', 'Corporate')
        AND f.shipping_mode IN ('First Class', 'Second Class', 'Standard Class')
        AND f.category_id IN (SELECT category_id FROM dim_category WHERE contains(category_name, 'Gear'))
), cards AS (
    SELECT 1 - sum(late) / count(*) AS on_time_rate, sum(sales) AS total_sales, sum(order_item_profit) AS total_profit,
        sum(order_item_profit) / nullif(sum(sales), 0) AS net_margin, coalesce(sum(sales) FILTER (WHERE late = 1), 0) AS revenue_at_risk,
        count(*) FILTER (WHERE order_item_profit < 0) / count(*) AS pct_lines_at_loss, count(*) AS n
    FROM kept
), modes AS (
    SELECT shipping_mode, sum(late) / count(*) AS late_rate, avg(days_shipping_scheduled) AS promised, avg(days_shipping_real) AS actual FROM kept GROUP BY 1
), found AS (
    SELECT 'cards' AS panel, 'all' AS item, unnest(['on_time_rate', 'total_sales', 'total_profit', 'net_margin', 'revenue_at_risk', 'pct_lines_at_loss']) AS measure,
        unnest([on_time_rate, CAST(total_sales AS DOUBLE), CAST(total_profit AS DOUBLE), net_margin, CAST(revenue_at_risk AS DOUBLE), pct_lines_at_loss]) AS value
    FROM cards WHERE n > 0
    UNION ALL SELECT 'shipping_mode', shipping_mode, unnest(['late_rate', 'avg_promised_days', 'avg_actual_days']), unnest([late_rate, promised, actual]) FROM modes
    UNION ALL SELECT 'month', month, 'late_rate', sum(late) / count(*) FROM kept GROUP BY month
    UNION ALL SELECT 'segment', customer_segment, 'revenue_at_risk', CAST(coalesce(sum(sales) FILTER (WHERE late = 1), 0) AS DOUBLE) FROM kept GROUP BY customer_segment
    UNION ALL SELECT 'discount_band', discount_band, 'avg_profit_per_line', sum(order_item_profit) / count(*) FROM kept GROUP BY discount_band
)
SELECT * FROM found
