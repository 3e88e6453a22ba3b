-- The star over every export row, repeats included, as CTEs.
cur AS (SELECT * FROM order_export),
-- include: star_tables
