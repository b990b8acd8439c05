SELECT source_id,
       CASE WHEN dq_rules != '' AND rules IS NULL THEN 'invalid'
            WHEN (rules ->> 'min_rows') IS NOT NULL OR json_array_length(rules, 'null_cols') > 0
              OR len(json_keys(rules, 'value_ranges')) > 0 OR len(json_keys(rules, 'referential')) > 0 THEN 'covered'
            ELSE 'none' END AS rule_state,
       avg((rule_state = 'covered')::INT) OVER () AS coverage
FROM (
    SELECT *, CASE WHEN json_valid(dq_rules) AND ltrim(dq_rules) LIKE '{%' THEN dq_rules::JSON END AS rules
    FROM sources_after_calls WHERE is_active)
