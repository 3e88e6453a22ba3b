-- Three late signals over the current fact, exact then rounded half up to 1 decimal.
WITH
-- include: current_star
, t AS (
    SELECT CAST(sum(late_delivery_risk) AS HUGEINT) AS fs, CAST(count(late_delivery_risk) AS HUGEINT) AS fn,
        CAST(sum(late) AS HUGEINT) AS late,
        CAST(count(*) FILTER (WHERE days_shipping_real > days_shipping_scheduled) AS HUGEINT) AS over,
        CAST(count(*) AS HUGEINT) AS n
    FROM fact
)
SELECT
    CASE WHEN fn > 0 THEN sign(fs) * ((2 * abs(fs) * 1000 + fn) // (2 * fn)) / 10 END AS risk_flag_pct,
    CASE WHEN n > 0 THEN (2 * late * 1000 + n) // (2 * n) / 10 END AS status_late_pct,
    CASE WHEN n > 0 THEN (2 * over * 1000 + n) // (2 * n) / 10 END AS actual_over_promise_pct
FROM t
