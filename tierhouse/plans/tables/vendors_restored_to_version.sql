SELECT * EXCLUDE (file_name, landed_at), 3::BIGINT AS table_version
FROM vendor_master
WHERE vendor_id IS NOT NULL AND landed_at < '2025-04-01'
QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY record_id DESC) = 1
