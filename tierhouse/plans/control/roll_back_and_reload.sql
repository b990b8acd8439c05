WITH landed AS (
    SELECT 'ap_invoices' AS source_id, landed_at, amount FROM ap_invoices
    UNION ALL
    SELECT 'ar_invoices', landed_at, amount FROM ar_invoices
), loads(source_id, job_no, since, until, kept) AS (VALUES
    ('ap_invoices', 1, '-infinity', '2025-07-01', true), ('ar_invoices', 1, '-infinity', '2025-07-01', true),
    ('ap_invoices', 2, '2025-09-01', '2025-10-01', false),
    ('ap_invoices', 3, '2025-07-01', 'infinity', true), ('ar_invoices', 3, '2025-07-01', 'infinity', true))
SELECT l.source_id, job_no, count(landed_at) AS rows_processed, count(landed_at) FILTER (kept) AS rows_kept,
       coalesce(sum(amount) FILTER (kept), 0) AS amount_kept
FROM loads l
LEFT JOIN landed r ON r.source_id = l.source_id AND landed_at > since::TIMESTAMP AND landed_at <= until::TIMESTAMP
GROUP BY ALL
