SELECT * EXCLUDE (landed_at), 'ar_receipts' AS _source_id, 'full' AS _load_type
FROM ar_receipts
WHERE landed_at < '2025-12-01'
