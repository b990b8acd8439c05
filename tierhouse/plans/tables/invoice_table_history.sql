WITH commits AS (
    SELECT max(landed_at) AS committed_at, 'append' AS operation, count(*) AS rows_added
    FROM ap_invoices GROUP BY date_trunc('month', landed_at)
    UNION ALL
    SELECT max(landed_at) + INTERVAL 1 HOUR, 'optimize', 0 FROM ap_invoices)
SELECT row_number() OVER (ORDER BY committed_at) - 1 AS version, *,
       (sum(rows_added) OVER (ORDER BY committed_at))::BIGINT AS total_rows
FROM commits
ORDER BY version DESC
LIMIT 10
