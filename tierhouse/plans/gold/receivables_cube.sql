WITH customers AS (
    SELECT customer_id, segment FROM customer_feed
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, record_id DESC) = 1
), balances AS (
    SELECT *, amount - (SELECT coalesce(sum(r.amount), 0) FROM ar_receipts r WHERE r.invoice_id = i.invoice_id) AS owed
    FROM customer_invoices i)
SELECT ['detail', 'segment', 'status', 'total'][grouping(segment, status) + 1] AS grain, segment, status,
       count(*) AS invoice_count, count(DISTINCT customer_id) AS customer_count, coalesce(sum(amount), 0) AS billed,
       coalesce(sum(owed), 0) AS open_amount
FROM balances LEFT JOIN customers USING (customer_id)
WHERE owed > 0 AND status IS DISTINCT FROM 'void'
GROUP BY CUBE (segment, status)
