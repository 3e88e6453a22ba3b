-- Late rate per order month over current lines; unparsable dates left out.
WITH cur AS (
    SELECT * FROM order_export
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingest_time DESC) = 1
), d AS (
    SELECT try_strptime(order_date, '%m/%d/%Y %H:%M') AS t, delivery_status FROM cur
)
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS lines,
    CAST(count(*) FILTER (WHERE delivery_status = 'Late delivery') AS BIGINT) AS late_lines,
    count(*) FILTER (WHERE delivery_status = 'Late delivery') / count(*) AS late_rate
FROM d WHERE t IS NOT NULL GROUP BY 1, 2
