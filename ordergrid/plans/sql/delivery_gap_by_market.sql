-- Mean gap between actual and promised days and late rate per market and shipping mode.
WITH
-- include: current_star
, t AS (
    SELECT o.market, f.shipping_mode, CAST(count(*) AS HUGEINT) AS n,
        CAST(sum(f.days_shipping_real - f.days_shipping_scheduled) AS HUGEINT) AS gs,
        CAST(count(f.days_shipping_real - f.days_shipping_scheduled) AS HUGEINT) AS gn,
        CAST(sum(f.late) AS HUGEINT) AS late
    FROM fact f JOIN dim_order o ON f.order_id = o.order_id
    GROUP BY o.market, f.shipping_mode
)
SELECT market, shipping_mode, CAST(n AS BIGINT) AS lines,
    CASE WHEN gn > 0 THEN sign(gs) * ((2 * abs(gs) * 100 + gn) // (2 * gn)) / 100 END AS avg_delivery_gap_days,
    (2 * late * 1000 + n) // (2 * n) / 10 AS late_rate_pct
FROM t
