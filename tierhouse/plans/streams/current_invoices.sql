SELECT * EXCLUDE (tax_rate, file_name, landed_at) FROM current_invoices
