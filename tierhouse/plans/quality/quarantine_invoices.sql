SELECT DISTINCT record_id, invoice_id, vendor_id, amount, file_name,
       concat_ws(',',
                 if(invoice_id IS NULL, 'null_check:invoice_id', NULL),
                 if(vendor_id IS NULL, 'null_check:vendor_id', NULL),
                 if(amount IS NULL, 'null_check:amount', NULL),
                 if(tax_rate < 0 OR tax_rate > 0.25 OR isnan(tax_rate), 'range_check:tax_rate', NULL),
                 if(vendor_id IS NOT NULL AND known IS NULL, 'referential:vendor_id', NULL)) AS failed_checks,
       if(failed_checks = '', 'valid', 'quarantine') AS destination
FROM ap_invoices LEFT JOIN (SELECT vendor_id, true AS known FROM current_vendors) USING (vendor_id)
