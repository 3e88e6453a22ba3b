-- Late rate and promised against actual days per shipping mode, unrounded.
WITH
-- include: current_star
SELECT shipping_mode, sum(late) / count(*) AS late_rate, avg(days_shipping_scheduled) AS avg_promised_days,
    avg(days_shipping_real) AS avg_actual_days
FROM fact GROUP BY shipping_mode
