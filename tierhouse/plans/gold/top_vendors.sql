SELECT entity_code,
       (row_number() OVER (PARTITION BY entity_code ORDER BY sum(amount) DESC, vendor_id))::INT AS spend_rank,
       vendor_id, vendor_name, count(*) AS invoice_count, sum(amount) AS spend,
       spend::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY entity_code), 0) AS spend_share
FROM current_invoices LEFT JOIN current_vendors USING (vendor_id)
WHERE status IS DISTINCT FROM 'void' AND vendor_id IS NOT NULL AND amount IS NOT NULL
GROUP BY entity_code, vendor_id, vendor_name
QUALIFY spend_rank <= 10
