SELECT environment, file_name, count(*) AS row_count, coalesce(sum(amount), 0) AS amount_total
FROM (
    SELECT 'prod' AS environment, * FROM gl_transactions WHERE landed_at < '2025-12-01'
    UNION ALL
    SELECT 'dev', * FROM gl_transactions WHERE landed_at < '2025-11-01' OR landed_at >= '2025-12-01')
GROUP BY environment, file_name
