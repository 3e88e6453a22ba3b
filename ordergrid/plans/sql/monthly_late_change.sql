-- Late rate per order month (order's date in the date dimension) and its change.
WITH
-- include: current_star
, m AS (
    SELECT d.year, d.month, CAST(sum(f.late) AS HUGEINT) AS late, CAST(count(*) AS HUGEINT) AS n
    FROM fact f JOIN dim_order o ON f.order_id = o.order_id JOIN dim_date d ON o.order_date_key = d.date_key
    GROUP BY d.year, d.month
), w AS (
    SELECT *, lag(late) OVER (ORDER BY year, month) AS pl, lag(n) OVER (ORDER BY year, month) AS pn FROM m
), x AS (
    SELECT *, (late * pn - pl * n) * 100 AS dnum, n * pn AS dden FROM w
)
SELECT year, month,
    (2 * late * 1000 + n) // (2 * n) / 10 AS late_pct,
    (2 * pl * 1000 + pn) // (2 * pn) / 10 AS prev_month_late_pct,
    sign(dnum) * ((2 * abs(dnum) * 10 + dden) // (2 * dden)) / 10 AS change_pts
FROM x ORDER BY year, month
