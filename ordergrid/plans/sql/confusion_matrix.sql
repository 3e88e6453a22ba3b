-- Actual against predicted lateness for the per-mode stand-in score, and the accuracy.
WITH
-- include: current_star
,
-- include: _stand_in_scores
, c AS (
    SELECT count(*) FILTER (WHERE is_late = 0 AND score < 0.5) AS tn, count(*) FILTER (WHERE is_late = 0 AND score >= 0.5) AS fp,
        count(*) FILTER (WHERE is_late = 1 AND score < 0.5) AS fn, count(*) FILTER (WHERE is_late = 1 AND score >= 0.5) AS tp
    FROM s
)
SELECT 0 AS actual, 0 AS predicted, CAST(tn AS DOUBLE) AS count_or_rate FROM c
UNION ALL SELECT 0, 1, fp FROM c
UNION ALL SELECT 1, 0, fn FROM c
UNION ALL SELECT 1, 1, tp FROM c
UNION ALL SELECT NULL, NULL, (tn + tp) / (tn + fp + fn + tp) FROM c
