SELECT invoice_id, vendor_id, clean_number, amount, first_value(invoice_id) OVER bill AS original_invoice_id,
       (invoice_date - first_value(invoice_date) OVER bill)::INT AS days_apart,
       coalesce(status = 'paid' AND first_value(status) OVER bill = 'paid', false) AS both_paid
FROM (SELECT *, upper(regexp_replace(invoice_number, '[^A-Za-z0-9]', '', 'g')) AS clean_number FROM current_invoices)
WHERE status IS DISTINCT FROM 'void' AND vendor_id IS NOT NULL AND amount IS NOT NULL AND clean_number != ''
WINDOW bill AS (PARTITION BY vendor_id, clean_number, amount ORDER BY invoice_date NULLS LAST, invoice_id)
QUALIFY invoice_id != original_invoice_id
