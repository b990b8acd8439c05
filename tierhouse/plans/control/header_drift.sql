WITH headers AS (
    SELECT source_id, file_path, names, lag(names) OVER files AS old_names, lag(file_path) OVER files AS previous_file
    FROM csv_lines WHERE has_header AND is_first
    WINDOW files AS (PARTITION BY source_id ORDER BY landed_at, file_path)
), positions AS (
    SELECT *, list_position(old_names, column_name) AS old_position, list_position(names, column_name) AS new_position
    FROM (SELECT *, unnest(list_distinct(names || old_names)) AS column_name FROM headers WHERE old_names IS NOT NULL))
SELECT source_id, file_path, column_name,
       CASE WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'removed' ELSE 'moved' END
           AS change_type,
       old_position, new_position, previous_file
FROM positions
WHERE old_position IS DISTINCT FROM new_position
