-- Reporting view of delivery per shipping mode, means rounded half up to 2 decimals.
WITH
-- include: current_star
, t AS (
    SELECT shipping_mode, CAST(count(*) AS HUGEINT) AS n,
        CAST(sum(days_shipping_scheduled) AS HUGEINT) AS ss, CAST(count(days_shipping_scheduled) AS HUGEINT) AS sn,
        CAST(sum(days_shipping_real) AS HUGEINT) AS rs, CAST(count(days_shipping_real) AS HUGEINT) AS rn,
        CAST(sum(days_shipping_real - days_shipping_scheduled) AS HUGEINT) AS gs,
        CAST(count(days_shipping_real - days_shipping_scheduled) AS HUGEINT) AS gn,
        CAST(sum(late) AS HUGEINT) AS late
    FROM fact GROUP BY shipping_mode
)
SELECT shipping_mode, CAST(n AS BIGINT) AS order_lines,
    CASE WHEN sn > 0 THEN sign(ss) * ((2 * abs(ss) * 100 + sn) // (2 * sn)) / 100 END AS avg_promised_days,
    CASE WHEN rn > 0 THEN sign(rs) * ((2 * abs(rs) * 100 + rn) // (2 * rn)) / 100 END AS avg_actual_days,
    CASE WHEN gn > 0 THEN sign(gs) * ((2 * abs(gs) * 100 + gn) // (2 * gn)) / 100 END AS avg_delivery_gap_days,
    (2 * late * 1000 + n) // (2 * n) / 10 AS late_rate_pct
FROM t
