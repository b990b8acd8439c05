SELECT CASE grouping(country, vendor_id) WHEN 0 THEN 'vendor' WHEN 1 THEN 'country' ELSE 'total' END AS grain,
       country, vendor_id, count(*) AS invoice_count, coalesce(sum(amount), 0) AS spend,
       coalesce(sum(amount) FILTER (status IN ('open', 'on_hold')), 0) AS unpaid
FROM current_invoices LEFT JOIN current_vendors USING (vendor_id)
WHERE status IS DISTINCT FROM 'void'
GROUP BY ROLLUP (country, vendor_id)
