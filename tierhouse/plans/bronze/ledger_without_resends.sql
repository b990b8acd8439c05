SELECT *, count(*) OVER copies AS copy_count, count(DISTINCT file_name) OVER copies AS file_count
FROM gl_transactions
WINDOW copies AS (
    PARTITION BY journal_id, line_no, entity_code, account_code, cost_center, posting_date, amount, invoice_id,
                 description)
QUALIFY row_number() OVER (copies ORDER BY record_id) = 1
