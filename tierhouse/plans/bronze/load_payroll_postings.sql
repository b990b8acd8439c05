SELECT try_cast(fields[1] AS BIGINT) AS _c0, nullif(fields[2], '') AS _c1, try_cast(fields[3] AS DATE) AS _c2,
       nullif(fields[4], '') AS _c3, try_cast(fields[5] AS DOUBLE) AS _c4, file_path AS _source_file
FROM file_fields
WHERE starts_with(file_path, 'landing/payroll_postings/') AND separator = '|'
