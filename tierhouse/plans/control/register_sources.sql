SELECT call_id, source_id, missing IS NULL AS accepted, 'Missing required field: ' || missing AS error_message,
       if(accepted, coalesce(header, true), NULL) AS header,
       if(accepted, coalesce(is_active, true), NULL) AS is_active,
       if(accepted, called_at, NULL) AS created_at
FROM (
    SELECT *, CASE WHEN source_id IS NULL THEN 'source_id' WHEN source_path IS NULL THEN 'source_path'
                   WHEN file_format IS NULL THEN 'file_format' WHEN target_table IS NULL THEN 'target_table'
                   WHEN load_type IS NULL THEN 'load_type' END AS missing
    FROM control_calls WHERE call_type = 'register')
