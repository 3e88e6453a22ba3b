-- Share of late feature rows.
WITH
-- include: current_star
, x AS (SELECT f.late FROM fact f LEFT JOIN dim_category k ON f.category_id = k.category_id)
SELECT CAST(count(*) AS BIGINT) AS lines, CAST(sum(late) AS BIGINT) AS late_lines, sum(late) / count(*) AS base_rate FROM x
