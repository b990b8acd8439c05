WITH commonest AS (
    SELECT source_id, file_path, len(fields) AS width
    FROM csv_lines
    GROUP BY source_id, file_path, width
    QUALIFY row_number() OVER (PARTITION BY source_id, file_path ORDER BY count(*) DESC, width) = 1)
SELECT source_id, file_path, line_no,
       if(len(fields) < if(has_header, len(names), width), 'too_few_fields', 'too_many_fields') AS reason, raw_line
FROM csv_lines JOIN commonest USING (source_id, file_path)
WHERE is_active AND len(fields) != if(has_header, len(names), width)
UNION ALL
SELECT source_id, file_path, line_no, 'invalid_json', raw_line
FROM sources JOIN file_lines ON starts_with(file_path, source_path)
WHERE is_active AND file_format = 'json' AND object IS NULL
