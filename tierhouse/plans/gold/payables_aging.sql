SELECT vendor_id, count(*) AS invoice_count,
       coalesce(sum(amount) FILTER (overdue <= 0), 0) AS not_due,
       coalesce(sum(amount) FILTER (overdue BETWEEN 1 AND 30), 0) AS days_1_30,
       coalesce(sum(amount) FILTER (overdue BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(amount) FILTER (overdue BETWEEN 61 AND 90), 0) AS days_61_90,
       coalesce(sum(amount) FILTER (overdue > 90), 0) AS over_90,
       coalesce(sum(amount) FILTER (overdue IS NULL), 0) AS no_due_date,
       coalesce(sum(amount), 0) AS total_unpaid
FROM (SELECT *, DATE '2025-12-31' - due_date AS overdue FROM current_invoices)
WHERE status IN ('open', 'on_hold') AND coalesce(invoice_date <= '2025-12-31', true)
GROUP BY vendor_id
