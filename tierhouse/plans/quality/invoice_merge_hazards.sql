SELECT invoice_id, count(*) AS batch_rows, count(DISTINCT record_id) AS record_count,
       max(record_id) AS newest_record_id,
       CASE WHEN invoice_id IS NULL THEN 'never_matches'
            WHEN invoice_id IN (SELECT invoice_id FROM ap_invoices WHERE landed_at < '2025-07-01') THEN 'merge_fails'
            ELSE 'inserts_duplicates' END AS effect
FROM ap_invoices
WHERE landed_at >= '2025-07-01'
GROUP BY invoice_id
HAVING batch_rows > 1 OR invoice_id IS NULL
