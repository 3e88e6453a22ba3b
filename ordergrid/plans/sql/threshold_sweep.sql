-- Precision and recall of the late class at each threshold, for the per-mode stand-in score.
WITH
-- include: current_star
,
-- include: _stand_in_scores
, t AS (SELECT unnest([0.30, 0.35, 0.40, 0.45, 0.50, 0.55, 0.60]) AS threshold)
SELECT CAST(t.threshold AS DOUBLE) AS threshold, CAST(count(*) FILTER (WHERE s.score >= t.threshold) AS BIGINT) AS flagged,
    coalesce(count(*) FILTER (WHERE s.score >= t.threshold AND s.is_late = 1) / nullif(count(*) FILTER (WHERE s.score >= t.threshold), 0), 0) AS precision,
    coalesce(count(*) FILTER (WHERE s.score >= t.threshold AND s.is_late = 1) / nullif(count(*) FILTER (WHERE s.is_late = 1), 0), 0) AS recall
FROM t CROSS JOIN s GROUP BY t.threshold
