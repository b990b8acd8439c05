WITH lines AS (
    SELECT * FROM gl_transactions
    WHERE journal_id IS NOT NULL AND line_no IS NOT NULL AND account_code IS NOT NULL
      AND coalesce(abs(amount) <= 9999999, true)
    QUALIFY row_number() OVER (PARTITION BY journal_id, line_no ORDER BY record_id DESC) = 1
), invoices AS (
    SELECT * FROM ap_invoices WHERE invoice_id IS NOT NULL AND vendor_id IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY record_id DESC) = 1
), vendors AS (
    SELECT vendor_id, arg_max(vendor_name, record_id) AS vendor_name FROM vendor_master GROUP BY vendor_id
), postings AS (
    SELECT invoice_id, -sum(amount) AS posted FROM lines WHERE upper(trim(account_code, ' ')) = 'L2100' GROUP BY ALL)
SELECT vendor_id, date_trunc('month', invoice_date)::DATE AS month_start, vendor_name, count(*) AS invoice_count,
       sum(amount) AS invoiced, coalesce(sum(posted), 0) AS posted
FROM invoices LEFT JOIN vendors USING (vendor_id) LEFT JOIN postings USING (invoice_id)
WHERE status IS DISTINCT FROM 'void'
GROUP BY vendor_id, month_start, vendor_name
