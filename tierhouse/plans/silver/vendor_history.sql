WITH starts AS (
    SELECT *, [vendor_name, bank_ref, country, category, terms_days::VARCHAR] AS tracked
    FROM vendor_snapshots
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY vendor_id ORDER BY landed_at))
SELECT vendor_id, landed_at AS valid_from, vendor_name, bank_ref, country, category, terms_days,
       lead(landed_at) OVER (PARTITION BY vendor_id ORDER BY landed_at) AS valid_to, valid_to IS NULL AS is_current
FROM starts
