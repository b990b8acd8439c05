WITH links(table_name, name, value, known) AS (
    SELECT 'gl_transactions', 'account_code', account_code, account_code IN (SELECT account_code FROM gl_accounts)
    FROM gl_transactions
    UNION ALL
    SELECT 'gl_transactions', 'invoice_id', invoice_id, invoice_id IN (SELECT invoice_id FROM ap_invoices)
    FROM gl_transactions
    UNION ALL
    SELECT 'ap_invoices', 'vendor_id', vendor_id, vendor_id IN (SELECT vendor_id FROM vendor_master) FROM ap_invoices
    UNION ALL
    SELECT 'ar_invoices', 'customer_id', customer_id, customer_id IN (SELECT customer_id FROM customer_feed)
    FROM ar_invoices
    UNION ALL
    SELECT 'ar_receipts', 'invoice_id', invoice_id, invoice_id IN (SELECT invoice_id FROM ar_invoices) FROM ar_receipts)
SELECT table_name, 'referential:' || name AS check_name, count(value) AS checked_rows,
       count(value) FILTER (known IS NOT TRUE) AS observed,
       count(DISTINCT value) FILTER (known IS NOT TRUE) AS orphan_keys, observed = 0 AS passed
FROM links
GROUP BY table_name, name
