WITH checks(source_id, check_name, observed, minimum) AS (
    SELECT 'gl_transactions',
           unnest(['null_check:journal_id', 'null_check:account_code', 'range_check:amount', 'min_row_count']),
           count(*) - unnest([count(journal_id), count(account_code),
                              count(*) FILTER (coalesce(abs(amount) <= 9999999, true)), 0]),
           500
    FROM gl_transactions
    UNION ALL
    SELECT 'ap_invoices',
           unnest(['null_check:invoice_id', 'null_check:vendor_id', 'null_check:amount', 'min_row_count']),
           count(*) - unnest([count(invoice_id), count(vendor_id), count(amount), 0]), 50
    FROM ap_invoices
    UNION ALL
    SELECT 'vendor_master', unnest(['null_check:vendor_id', 'null_check:vendor_name', 'min_row_count']),
           count(*) - unnest([count(vendor_id), count(vendor_name), 0]), 10
    FROM vendor_master)
SELECT source_id, check_name, observed, if(check_name = 'min_row_count', observed >= minimum, observed = 0) AS passed
FROM checks
