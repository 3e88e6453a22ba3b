-- Feature rows with each shipping mode's share of late rows as a fixed score.
x AS (
    SELECT f.shipping_mode, f.late AS is_late FROM fact f LEFT JOIN dim_category k ON f.category_id = k.category_id
), s AS (
    SELECT is_late, avg(is_late) OVER (PARTITION BY shipping_mode) AS score FROM x
)
