SELECT try_cast(fields[list_position(names, 'line_id')] AS BIGINT) AS line_id,
       nullif(fields[list_position(names, 'bank_account')], '') AS bank_account,
       try_cast(fields[list_position(names, 'value_date')] AS DATE) AS value_date,
       try_cast(fields[list_position(names, 'amount')] AS DOUBLE) AS amount,
       nullif(fields[list_position(names, 'counterparty')], '') AS counterparty,
       nullif(fields[list_position(names, 'narrative')], '') AS narrative,
       file_path AS _source_file
FROM file_fields
WHERE starts_with(file_path, 'landing/bank_statements/') AND separator = ';' AND NOT is_first
