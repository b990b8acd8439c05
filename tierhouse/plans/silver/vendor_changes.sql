WITH grid AS (
    SELECT landed_at, vendor_id, if(record_id IS NULL, NULL, s) AS now,
           lag(now) OVER (PARTITION BY vendor_id ORDER BY landed_at) AS was
    FROM (SELECT DISTINCT landed_at FROM vendor_master)
    CROSS JOIN (SELECT vendor_id FROM current_vendors)
    LEFT JOIN vendor_snapshots s USING (landed_at, vendor_id)
), compared AS (
    SELECT *, concat_ws(',',
                        if(now.vendor_name IS DISTINCT FROM was.vendor_name, 'vendor_name', NULL),
                        if(now.tax_ref IS DISTINCT FROM was.tax_ref, 'tax_ref', NULL),
                        if(now.bank_ref IS DISTINCT FROM was.bank_ref, 'bank_ref', NULL),
                        if(now.country IS DISTINCT FROM was.country, 'country', NULL),
                        if(now.category IS DISTINCT FROM was.category, 'category', NULL),
                        if(now.terms_days IS DISTINCT FROM was.terms_days, 'terms_days', NULL)) AS differing
    FROM grid WHERE now IS NOT NULL OR was IS NOT NULL)
SELECT landed_at AS snapshot_at, vendor_id,
       CASE WHEN was IS NULL THEN 'insert' WHEN now IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       if(change_type = 'update', differing, NULL) AS changed_columns
FROM compared
WHERE change_type != 'update' OR differing != ''
