-- Each month's report recomputed from the rows that had landed by each of 13 instants.
WITH versions AS (
    SELECT DISTINCT order_item_id, ingest_time, date_trunc('month', try_strptime(order_date, '%m/%d/%Y %H:%M')) AS month,
        CAST(CAST(sales AS VARCHAR) AS DECIMAL(22,2)) AS sales, delivery_status
    FROM order_export
), reports AS (
    SELECT DISTINCT month AS order_month, age, month + to_months(age + 1) AS instant FROM versions, range(13) r(age)
    WHERE month IS NOT NULL AND month + to_months(age + 1) <= (SELECT max(ingest_time) FROM order_export)
), known AS (
    SELECT instant, v.* FROM (SELECT DISTINCT instant FROM reports) JOIN versions v ON v.ingest_time < instant
    QUALIFY row_number() OVER (PARTITION BY instant, order_item_id ORDER BY ingest_time DESC) = 1
)
SELECT CAST(order_month AS DATE) AS order_month, CAST(age AS INTEGER) AS age_months, count(*) AS lines, CAST(sum(sales) AS DECIMAL(22,2)) AS sales,
    count(*) FILTER (WHERE delivery_status = 'Late delivery') / count(*) AS late_rate
FROM reports r JOIN known k ON k.instant = r.instant AND k.month = r.order_month GROUP BY ALL
