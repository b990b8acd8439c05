WITH schedule AS (
    SELECT run_at, lag(run_at) OVER (ORDER BY run_at) AS previous
    FROM generate_series(TIMESTAMP '2025-04-01 10:00', TIMESTAMP '2026-01-01 10:00', INTERVAL 3 MONTH) t(run_at))
SELECT run_at, record_id, invoice_id, vendor_id, invoice_date, amount
FROM schedule JOIN ap_invoices ON landed_at <= run_at AND (previous IS NULL OR invoice_date::TIMESTAMP > previous)
