-- Headline sales, profit, net margin and share of lines at a loss.
WITH
-- include: current_star
, t AS (
    SELECT sum(sales) AS sales, sum(order_item_profit) AS profit,
        CAST(sum(sales) * 100 AS HUGEINT) AS sc, CAST(sum(order_item_profit) * 100 AS HUGEINT) AS pc,
        CAST(count(*) FILTER (WHERE order_item_profit < 0) AS HUGEINT) AS loss, CAST(count(*) AS HUGEINT) AS n
    FROM fact
)
SELECT CAST(round(sales, 0) AS DOUBLE) AS total_sales, CAST(round(profit, 0) AS DOUBLE) AS total_profit,
    CASE WHEN sc <> 0 THEN sign(pc) * sign(sc) * ((2 * abs(pc) * 1000 + abs(sc)) // (2 * abs(sc))) / 10 END AS net_margin_pct,
    CASE WHEN n > 0 THEN (2 * loss * 1000 + n) // (2 * n) / 10 END AS pct_lines_at_loss
FROM t
