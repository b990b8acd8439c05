WITH sides AS (
    SELECT *, landed_at >= '2025-07-01' AS in_batch FROM vendor_master WHERE vendor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor_id, in_batch ORDER BY record_id DESC) = 1)
SELECT vendor_id, first(vendor_name ORDER BY in_batch) AS vendor_name, first(tax_ref ORDER BY in_batch) AS tax_ref,
       last(bank_ref ORDER BY in_batch) AS bank_ref, first(country ORDER BY in_batch) AS country,
       first(category ORDER BY in_batch) AS category, last(terms_days ORDER BY in_batch) AS terms_days,
       CASE WHEN count(*) = 2 THEN 'updated' WHEN bool_or(in_batch) THEN 'inserted' ELSE 'kept' END AS outcome
FROM sides
GROUP BY vendor_id
