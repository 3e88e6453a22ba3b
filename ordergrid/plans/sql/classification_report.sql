-- Precision, recall, F1 and support per class and averaged, for the per-mode stand-in score.
WITH
-- include: current_star
,
-- include: _stand_in_scores
, c AS (
    SELECT count(*) FILTER (WHERE is_late = 0 AND score < 0.5) AS tn, count(*) FILTER (WHERE is_late = 0 AND score >= 0.5) AS fp,
        count(*) FILTER (WHERE is_late = 1 AND score < 0.5) AS fn, count(*) FILTER (WHERE is_late = 1 AND score >= 0.5) AS tp
    FROM s
), m AS (
    SELECT coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0, tn + fp AS s0,
        coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1, tp + fn AS s1
    FROM c
), f AS (
    SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM m
)
SELECT 'on time' AS label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT 'late', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1), (f0 * s0 + f1 * s1) / (s0 + s1), s0 + s1 FROM f
