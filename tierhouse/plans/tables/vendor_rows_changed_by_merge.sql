WITH sides AS (
    SELECT * EXCLUDE (record_id, file_name, landed_at), landed_at >= '2025-10-01' AS in_batch
    FROM vendor_master WHERE vendor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor_id, in_batch ORDER BY record_id DESC) = 1
), earlier AS (
    SELECT * EXCLUDE (in_batch) FROM sides WHERE NOT in_batch
), later AS (
    SELECT * EXCLUDE (in_batch) FROM sides
    QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY in_batch DESC) = 1)
SELECT *, 'added' AS change, 1::BIGINT AS copies FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed', 1 FROM (FROM earlier EXCEPT FROM later)
