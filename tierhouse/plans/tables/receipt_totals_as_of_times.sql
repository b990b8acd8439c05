SELECT as_of, pay_method, count(*) AS receipt_count, coalesce(sum(amount), 0) AS received
FROM generate_series(TIMESTAMP '2025-04-01', TIMESTAMP '2026-01-01', INTERVAL 3 MONTH) t(as_of)
JOIN ar_receipts ON landed_at < as_of
GROUP BY as_of, pay_method
