WITH counts AS (
    SELECT file_name, unnest(['invoice_id', 'vendor_id', 'amount', NULL]) AS checked,
           count(*) - unnest([count(invoice_id), count(vendor_id), count(amount), 0]) AS observed
    FROM ap_invoices GROUP BY file_name)
SELECT file_name, coalesce('null_check:' || checked, 'min_row_count') AS check_name, observed,
       if(checked IS NULL, observed >= 50, observed = 0) AS passed,
       observed || coalesce(' nulls in ''' || checked || '''', ' rows found, minimum: 50') AS detail,
       bool_and(passed) OVER (PARTITION BY file_name) AS file_passed
FROM counts
