WITH RECURSIVE details AS (
    SELECT vendor_id, unnest(['tax ' || nullif(upper(trim(tax_ref, ' ')), ''),
                              'bank ' || nullif(upper(trim(bank_ref, ' ')), '')]) AS detail
    FROM current_vendors
), reached(vendor_id, other) AS (
    SELECT vendor_id, vendor_id FROM current_vendors
    UNION
    SELECT r.vendor_id, b.vendor_id
    FROM reached r JOIN details a ON a.vendor_id = r.other JOIN details b USING (detail))
SELECT vendor_id, vendor_name, min(other) AS master_vendor_id, count(*) AS group_size
FROM current_vendors JOIN reached USING (vendor_id)
GROUP BY vendor_id, vendor_name
