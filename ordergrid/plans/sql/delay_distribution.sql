-- Lines and share per days over or under the promise.
WITH
-- include: current_star
SELECT CAST(days_shipping_real - days_shipping_scheduled AS INTEGER) AS delay_days, CAST(count(*) AS BIGINT) AS lines,
    count(*) / sum(count(*)) OVER () AS share
FROM fact GROUP BY 1
