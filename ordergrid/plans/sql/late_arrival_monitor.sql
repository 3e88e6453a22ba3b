-- Rows arriving per ingest day, late ones (over 30 days after the order) and unparsable order dates.
WITH r AS (SELECT ingest_time, try_strptime(order_date, '%m/%d/%Y %H:%M') AS t FROM order_export)
SELECT CAST(ingest_time AS DATE) AS ingest_day, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(*) FILTER (WHERE ingest_time > t + INTERVAL 30 DAY) AS BIGINT) AS late_rows,
    CAST(count(*) FILTER (WHERE t IS NULL) AS BIGINT) AS unparsable_rows
FROM r GROUP BY 1
