-- Over-promise share per mode today and with re-quoted promises.
WITH
-- include: current_star
SELECT f.shipping_mode, CAST(count(*) AS BIGINT) AS lines,
    count(*) FILTER (WHERE f.days_shipping_real > f.days_shipping_scheduled) / count(*) AS over_promise_now,
    count(*) FILTER (WHERE f.days_shipping_real > coalesce(p.requoted_days, f.days_shipping_scheduled)) / count(*) AS over_promise_requoted
FROM fact f LEFT JOIN shipping_promises p ON f.shipping_mode = p.shipping_mode
GROUP BY f.shipping_mode
