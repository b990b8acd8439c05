SELECT * EXCLUDE (landed_at),
       CASE WHEN landed_at < '2025-04-01' THEN 0 WHEN landed_at < '2025-07-01' THEN 1 ELSE 4 END::BIGINT AS added_in
FROM ar_receipts
WHERE landed_at < '2025-07-01' OR landed_at >= '2025-10-01'
