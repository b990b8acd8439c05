WITH records AS (
    SELECT DISTINCT * EXCLUDE (record_id, file_name),
           vendor_id IS NULL OR vendor_name IS NULL OR coalesce(terms_days NOT BETWEEN 0 AND 90, false) AS invalid
    FROM vendor_master
), judged AS (
    SELECT CASE WHEN invalid THEN 'invalid'
                WHEN count(*) OVER (PARTITION BY invalid, vendor_id, landed_at) > 1 THEN 'conflict' END AS state,
           * EXCLUDE (invalid)
    FROM records
), changes AS (
    SELECT * EXCLUDE (state) FROM judged WHERE state IS NULL
    QUALIFY json_array(vendor_name, tax_ref, bank_ref, country, category, terms_days) IS DISTINCT FROM
            lag(json_array(vendor_name, tax_ref, bank_ref, country, category, terms_days))
            OVER (PARTITION BY vendor_id ORDER BY landed_at)
), versions AS (
    SELECT *, lead(landed_at) OVER (PARTITION BY vendor_id ORDER BY landed_at) AS valid_to FROM changes)
SELECT if(valid_to IS NULL, 'current', 'closed') AS state, * FROM versions
UNION ALL
SELECT *, NULL FROM judged WHERE state IS NOT NULL
