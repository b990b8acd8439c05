WITH balances AS (
    SELECT month_end, entity_code, month_end - due_date AS overdue,
           amount - (SELECT coalesce(sum(r.amount), 0) FROM ar_receipts r
                     WHERE r.invoice_id = i.invoice_id AND received_on <= month_end) AS balance
    FROM customer_invoices i
    JOIN (SELECT last_day(make_date(2025, range, 1)) AS month_end FROM range(1, 13)) ON invoice_date <= month_end
    WHERE status IS DISTINCT FROM 'void')
SELECT month_end, entity_code,
       CASE WHEN overdue IS NULL THEN 'no_due_date' WHEN overdue > 90 THEN 'over_90' WHEN overdue > 60 THEN 'days_61_90'
            WHEN overdue > 30 THEN 'days_31_60' WHEN overdue > 0 THEN 'days_1_30' ELSE 'not_due' END AS bucket,
       count(*) AS invoice_count, sum(balance) AS open_amount
FROM balances
WHERE balance > 0
GROUP BY month_end, entity_code, bucket
