WITH checked(table_name, record_id, column_name, file_name, value, low, high) AS (
    SELECT 'gl_transactions', record_id, 'amount', file_name, amount::DOUBLE, -9999999, 9999999 FROM gl_transactions
    UNION SELECT 'ap_invoices', record_id, 'tax_rate', file_name, tax_rate, 0, 0.25 FROM ap_invoices
    UNION SELECT 'vendor_master', record_id, 'terms_days', file_name, terms_days, 1, 90 FROM vendor_master
    UNION SELECT 'expense_claims', record_id, 'amount', file_name, try_cast(amount AS DOUBLE), NULL, 5000
    FROM expense_claims WHERE trim(amount, ' ') SIMILAR TO '-?[0-9]+([.][0-9]+)?')
SELECT table_name, record_id, column_name, file_name, if(value < low, 'below', 'above') AS violation,
       if(isnan(value), NULL, value) AS checked_value
FROM checked
WHERE value < low OR value > high OR isnan(value)
