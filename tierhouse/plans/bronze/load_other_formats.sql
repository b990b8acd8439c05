SELECT invoice_id, customer_id,
       if(channel = 'edi' AND regexp_full_match(entity_code, '[\s\v\x85\pZ]*'), NULL, entity_code) AS entity_code,
       invoice_date, due_date, amount, channel,
       if(channel = 'edi' AND regexp_full_match(status, '[\s\v\x85\pZ]*'), NULL, status) AS status,
       if(channel = 'edi', 'ar_edi', 'ar_other') AS _source_id, 'full' AS _load_type
FROM ar_invoices
