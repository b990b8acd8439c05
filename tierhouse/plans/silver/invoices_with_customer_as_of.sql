SELECT invoice_id, i.customer_id, invoice_date, amount, changed_at, segment, credit_limit
FROM customer_invoices i LEFT JOIN customer_changes c
  ON c.customer_id = i.customer_id AND changed_at::DATE <= invoice_date
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY changed_at DESC) = 1
