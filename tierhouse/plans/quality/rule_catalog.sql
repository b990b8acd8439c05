WITH rule_sets AS (
    SELECT *, CASE WHEN json_valid(dq_rules) AND ltrim(dq_rules) LIKE '{%' THEN dq_rules::JSON END AS rules
    FROM control_calls WHERE call_type = 'register' AND dq_rules != '')
SELECT call_id, 'null_check:' || unnest(rules ->> '$.null_cols[*]') AS check_name, source_id,
       NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::VARCHAR AS lookup
FROM rule_sets
UNION
SELECT call_id, 'min_row_count', source_id, (rules ->> 'min_rows')::DOUBLE, NULL, NULL
FROM rule_sets WHERE (rules ->> 'min_rows') IS NOT NULL
UNION
SELECT call_id, 'range_check:' || name, source_id, (rules -> 'value_ranges' -> name ->> 'min')::DOUBLE,
       (rules -> 'value_ranges' -> name ->> 'max')::DOUBLE, NULL
FROM (SELECT *, unnest(json_keys(rules, 'value_ranges')) AS name FROM rule_sets)
UNION
SELECT call_id, 'referential:' || name, source_id, NULL, NULL, rules -> 'referential' ->> name
FROM (SELECT *, unnest(json_keys(rules, 'referential')) AS name FROM rule_sets)
UNION
SELECT call_id, 'invalid_rules', source_id, NULL, NULL, NULL FROM rule_sets WHERE rules IS NULL
