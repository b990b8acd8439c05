WITH sides AS (
    SELECT *, landed_at >= '2025-07-01' AS in_batch, if(invoice_id IS NULL, record_id, NULL) AS alone
    FROM ap_invoices)
SELECT * EXCLUDE (tax_rate, file_name, landed_at, in_batch, alone),
       CASE WHEN NOT in_batch THEN 'kept' WHEN bool_and(in_batch) OVER invoice THEN 'inserted' ELSE 'updated' END
           AS outcome
FROM sides
WINDOW invoice AS (PARTITION BY invoice_id, alone)
QUALIFY row_number() OVER (invoice ORDER BY in_batch DESC, record_id DESC) = 1
