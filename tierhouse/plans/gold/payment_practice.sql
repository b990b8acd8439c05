WITH invoices AS (
    SELECT * FROM ap_invoices WHERE invoice_id IS NOT NULL AND vendor_id IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY record_id DESC) = 1
), vendors AS (
    SELECT * FROM vendor_master WHERE vendor_id IS NOT NULL AND vendor_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY record_id DESC) = 1)
SELECT category, date_trunc('month', paid_date)::DATE AS month_start, count(*) AS paid_invoices,
       count(*) FILTER (paid_date > due_date) AS paid_late, sum(amount) AS paid_amount,
       max(paid_date - invoice_date)::INT AS max_days_to_pay
FROM invoices LEFT JOIN vendors USING (vendor_id)
WHERE status = 'paid'
GROUP BY ALL
