SELECT if(json_type(object, 'order_id') LIKE '%BIGINT', try_cast(object ->> 'order_id' AS BIGINT), NULL) AS order_id,
       if(json_type(object, 'ordered_at') = 'VARCHAR', object ->> 'ordered_at', NULL) AS ordered_at,
       if(json_type(object, 'approved') = 'BOOLEAN', (object ->> 'approved') = 'true', NULL) AS approved,
       if(json_type(object, '$.supplier.name') = 'VARCHAR', object ->> '$.supplier.name', NULL) AS supplier_name,
       if(json_type(object, '$.supplier.country') = 'VARCHAR', object ->> '$.supplier.country', NULL)
           AS supplier_country,
       if(json_type(object, 'lines') = 'ARRAY', json_array_length(object, 'lines'), NULL)::INT AS line_count,
       if(object IS NULL, raw_line, NULL) AS _corrupt_record,
       file_path AS _source_file
FROM file_lines
WHERE starts_with(file_path, 'landing/purchase_orders/')
