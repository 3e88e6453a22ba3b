-- Promised against actual days and late share per shipping mode.
WITH
-- include: current_star
, t AS (
    SELECT shipping_mode, CAST(count(*) AS HUGEINT) AS n,
        CAST(sum(days_shipping_scheduled) AS HUGEINT) AS ss, CAST(count(days_shipping_scheduled) AS HUGEINT) AS sn,
        CAST(sum(days_shipping_real) AS HUGEINT) AS rs, CAST(count(days_shipping_real) AS HUGEINT) AS rn,
        CAST(sum(late) AS HUGEINT) AS late
    FROM fact GROUP BY shipping_mode
)
SELECT shipping_mode, CAST(n AS BIGINT) AS lines,
    CASE WHEN sn > 0 THEN sign(ss) * ((2 * abs(ss) * 10 + sn) // (2 * sn)) / 10 END AS promised_days,
    CASE WHEN rn > 0 THEN sign(rs) * ((2 * abs(rs) * 10 + rn) // (2 * rn)) / 10 END AS actual_days,
    (2 * late * 1000 + n) // (2 * n) / 10 AS late_pct
FROM t ORDER BY late_pct DESC
