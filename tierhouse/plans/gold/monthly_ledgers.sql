WITH documents(ledger, entity_code, dated, amount) AS (
    SELECT 'gl', entity_code, posting_date, amount FROM current_lines
    UNION ALL SELECT 'ap', entity_code, invoice_date, amount FROM current_invoices WHERE status IS DISTINCT FROM 'void'
    UNION ALL SELECT 'ar', entity_code, invoice_date, amount FROM customer_invoices
    WHERE status IS DISTINCT FROM 'void')
SELECT ledger, entity_code, date_trunc('month', dated)::DATE AS month_start, count(*) AS document_count,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS positive_total,
       coalesce(sum(amount) FILTER (amount < 0), 0) AS negative_total, coalesce(sum(amount), 0) AS net_total
FROM documents
GROUP BY ledger, entity_code, month_start
