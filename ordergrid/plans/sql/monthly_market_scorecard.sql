-- Per order month and market: lines, sales, margin, late rate and change in sales.
WITH
-- include: current_star
, m AS (
    SELECT CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month, o.market,
        CAST(count(*) AS BIGINT) AS lines, sum(f.sales) AS sales,
        sum(f.order_item_profit) / nullif(sum(f.sales), 0) AS net_margin, sum(f.late) / count(*) AS late_rate
    FROM fact f JOIN dim_order o ON f.order_id = o.order_id
    WHERE o.order_date IS NOT NULL AND o.market IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, sales - lag(sales) OVER (PARTITION BY market ORDER BY year, month) AS sales_change FROM m
