SELECT file_path, landed_at, source_id,
       CASE WHEN source_id IS NULL THEN 'unregistered' WHEN is_active THEN 'active' ELSE 'inactive' END AS source_state,
       strlen(file_text) AS size_bytes,
       (SELECT count(*) FROM file_lines l WHERE l.file_path = f.file_path) AS line_count,
       nullif(original, file_path) AS duplicate_of
FROM (
    SELECT *, first(file_path) OVER (
        PARTITION BY regexp_replace(file_path, '[^/]*$', ''), file_text ORDER BY landed_at, file_path) AS original
    FROM landing_files) f
LEFT JOIN sources ON starts_with(file_path, source_path)
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY length(source_path) DESC, source_id) = 1
