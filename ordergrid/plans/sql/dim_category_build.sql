-- The category dimension built from every export row.
WITH
-- include: export_star
SELECT * FROM dim_category
