WITH cells AS (
    SELECT source_id, file_path, landed_at, place, if(has_header, names[place], '_c' || (place - 1)) AS column_name,
           if(has_header AND is_first, NULL, nullif(fields[place], '')) AS v
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM csv_lines)
    WHERE NOT has_header OR list_position(names, names[place]) = place)
SELECT source_id, column_name,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN count(v) = count(try_cast(v AS INT)) FILTER (v SIMILAR TO '[+-]?[0-9]+') THEN 'int'
            WHEN count(v) = count(try_cast(v AS BIGINT)) FILTER (v SIMILAR TO '[+-]?[0-9]+') THEN 'bigint'
            WHEN count(v) = count(try_cast(v AS DOUBLE)) FILTER (v SIMILAR TO '[0-9.eE+-]+') THEN 'double'
            WHEN count(v) = count(try_strptime(v, '%Y-%m-%d')) FILTER (length(v) = 10) THEN 'date'
            WHEN count(v) = count(try_strptime(v, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])) FILTER (length(v) IN (10, 19))
                THEN 'timestamp'
            WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       first(file_path ORDER BY landed_at, file_path) AS first_file,
       first(place ORDER BY landed_at, file_path)::INT AS ordinal
FROM cells
WHERE column_name IS NOT NULL
GROUP BY source_id, column_name
