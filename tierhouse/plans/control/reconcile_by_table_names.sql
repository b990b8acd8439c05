WITH landed AS (
    SELECT 'ap_invoices' AS source_id, landed_at, amount FROM ap_invoices
    UNION ALL
    SELECT 'ar_receipts', landed_at, amount FROM ar_receipts)
SELECT environment, s.source_id, 'bronze.' || s.source_id AS target_table, runs::BIGINT AS successful_runs,
       count(landed_at) AS audited_rows, count(landed_at) AS row_count, coalesce(sum(amount), 0) AS amount_total
FROM (VALUES ('prod', 2), ('dev', 1)) e(environment, runs)
CROSS JOIN (VALUES ('ap_invoices'), ('ar_receipts')) s(source_id)
LEFT JOIN landed r ON r.source_id = s.source_id AND (environment = 'prod' OR landed_at <= '2025-07-01')
GROUP BY ALL
