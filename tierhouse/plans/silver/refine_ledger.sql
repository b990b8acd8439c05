SELECT record_id, journal_id, line_no, nullif(trim(entity_code, ' '), '') AS entity_code, a.account_code,
       nullif(trim(cost_center, ' '), '') AS cost_center, posting_date, amount, invoice_id,
       nullif(trim(description, ' '), '') AS description, account_type
FROM gl_transactions t JOIN gl_accounts a ON a.account_code = upper(nullif(trim(t.account_code, ' '), ''))
WHERE journal_id IS NOT NULL AND line_no IS NOT NULL AND coalesce(abs(amount) <= 9999999, true)
QUALIFY row_number() OVER (PARTITION BY journal_id, line_no ORDER BY record_id DESC) = 1
