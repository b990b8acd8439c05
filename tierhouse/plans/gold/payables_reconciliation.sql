SELECT invoice_id, invoiced, posted, coalesce(invoiced, 0) - coalesce(posted, 0) AS difference,
       CASE WHEN invoiced IS NULL THEN 'no_invoice' WHEN posted IS NULL THEN 'not_posted'
            WHEN difference = 0 THEN 'matched' ELSE 'amount_differs' END AS outcome
FROM (SELECT invoice_id, if(status = 'void', 0, coalesce(amount, 0)) AS invoiced FROM current_invoices)
FULL JOIN (
    SELECT invoice_id, -sum(coalesce(amount, 0)) AS posted
    FROM current_lines WHERE invoice_id IS NOT NULL AND account_code = 'L2100' GROUP BY invoice_id) USING (invoice_id)
