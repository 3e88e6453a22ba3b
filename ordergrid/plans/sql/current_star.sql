-- The current star: each line's newest version, cleaned and modelled, as CTEs.
cur AS (
    SELECT * FROM order_export
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingest_time DESC) = 1
),
-- include: star_tables
