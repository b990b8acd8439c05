SELECT source_id AS _source_id, file_path AS _source_file, line_no, raw_line, load_type AS _load_type
FROM sources JOIN file_lines ON starts_with(file_path, source_path)
WHERE is_active AND (file_format = 'json' OR file_format = 'csv' AND NOT (is_first AND coalesce(header, true)))
