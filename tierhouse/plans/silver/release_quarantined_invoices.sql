WITH vendors AS (
    SELECT vendor_id, min(1 + (landed_at >= '2025-04-01')::INT + (landed_at >= '2025-10-01')::INT) AS known_in
    FROM vendor_master GROUP BY vendor_id
), records AS (
    SELECT DISTINCT record_id, invoice_id, vendor_id, amount,
           1 + (landed_at >= '2025-04-01')::INT + (landed_at >= '2025-10-01')::INT AS arrived_in,
           if(invoice_id IS NULL OR amount IS NULL OR known_in IS NULL, NULL, greatest(arrived_in, known_in))
               AS passed_in
    FROM ap_invoices LEFT JOIN vendors USING (vendor_id))
SELECT *, CASE WHEN passed_in IS NULL THEN 'quarantined'
               WHEN record_id = max(record_id) OVER (PARTITION BY invoice_id, passed_in IS NULL) THEN 'current'
               ELSE 'superseded' END AS state
FROM records
