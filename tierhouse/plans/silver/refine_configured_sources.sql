WITH judged AS (
    SELECT DISTINCT 'ap_invoices' AS source_id, record_id AS row_id, invoice_id AS key, invoice_id, amount,
           (invoice_id IS NULL)::INT + (vendor_id IS NULL)::INT + (amount IS NULL)::INT AS failed_count
    FROM ap_invoices
    UNION ALL
    SELECT DISTINCT 'ar_invoices', invoice_id, invoice_id, invoice_id, amount,
           (customer_id IS NULL)::INT + (amount IS NULL)::INT
    FROM ar_invoices
    UNION ALL
    SELECT 'ar_receipts', receipt_id, receipt_id, invoice_id, amount,
           coalesce(amount NOT BETWEEN 0 AND 9999999, false)::INT + (invoice_id IS NOT NULL AND NOT EXISTS (
               FROM ar_invoices i
               WHERE i.invoice_id = r.invoice_id AND (i.landed_at < '2025-07-01' OR r.landed_at >= '2025-07-01')))::INT
    FROM ar_receipts r)
SELECT source_id, row_id, if(failed_count = 0, 'silver', 'quarantine') AS destination, invoice_id, amount, failed_count
FROM judged
QUALIFY failed_count > 0 OR row_number() OVER (PARTITION BY source_id, key, failed_count = 0 ORDER BY row_id DESC) = 1
