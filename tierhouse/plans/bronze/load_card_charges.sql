SELECT try_cast(fields[list_position(names, 'charge_id')] AS BIGINT) AS charge_id,
       try_cast(fields[list_position(names, 'charged_on')] AS DATE) AS charged_on,
       try_cast(fields[list_position(names, 'amount')] AS DOUBLE) AS amount,
       try_cast(fields[list_position(names, 'auth_code')] AS BIGINT) AS auth_code,
       try_cast(fields[list_position(names, 'batch_ref')] AS BIGINT) AS batch_ref,
       try_cast(fields[list_position(names, 'fee')] AS DOUBLE) AS fee,
       nullif(fields[list_position(names, 'terminal')], '') AS terminal,
       nullif(fields[list_position(names, 'merchant')], '') AS merchant,
       try_cast(fields[list_position(names, 'contactless')] AS BOOLEAN) AS contactless,
       file_path AS _source_file
FROM file_fields
WHERE starts_with(file_path, 'landing/card_charges/') AND separator = ',' AND NOT is_first
