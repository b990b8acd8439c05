WITH contents AS (
    SELECT environment, status, amount
    FROM (VALUES ('prod'), ('dev')) e(environment)
    JOIN ap_invoices ON invoice_id IS NOT NULL AND (environment = 'dev' OR landed_at < '2025-12-01')
    QUALIFY row_number() OVER (
        PARTITION BY environment, invoice_id ORDER BY landed_at >= '2025-12-01' DESC, record_id DESC) = 1)
SELECT environment, status, count(*) AS invoice_count, coalesce(sum(amount), 0) AS amount_total
FROM contents
GROUP BY environment, status
