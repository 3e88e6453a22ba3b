-- Lines received per batch against the manifest's declared count.
WITH m AS (SELECT DISTINCT batch_id, file_name, declared_rows FROM export_batches),
r AS (SELECT batch_id, count(*) AS received FROM order_export GROUP BY batch_id),
j AS (
    SELECT coalesce(m.batch_id, r.batch_id) AS batch_id, m.file_name, m.declared_rows, coalesce(r.received, 0) AS received,
        m.batch_id IS NOT NULL AS in_manifest
    FROM m FULL OUTER JOIN r ON m.batch_id = r.batch_id
)
SELECT batch_id, file_name, CAST(declared_rows AS BIGINT) AS declared_rows, CAST(received AS BIGINT) AS received_rows,
    CAST(received - declared_rows AS BIGINT) AS difference,
    CASE WHEN NOT in_manifest THEN 'no_manifest' WHEN declared_rows IS NULL THEN 'undeclared'
         WHEN received = declared_rows THEN 'match' ELSE 'mismatch' END AS status
FROM j
