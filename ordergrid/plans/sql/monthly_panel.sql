-- Late rate per month of each line's own order date; unmatched lines form a NULL month.
WITH
-- include: current_star
SELECT d.year, d.month, CAST(count(*) AS BIGINT) AS lines, sum(f.late) / count(*) AS late_rate
FROM fact f LEFT JOIN dim_date d ON f.order_date_key = d.date_key
GROUP BY d.year, d.month
