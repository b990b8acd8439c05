SELECT record_id, invoice_id, vendor_id, invoice_date, amount, landed_at, 'ap_invoices' AS _source_id FROM ap_invoices
