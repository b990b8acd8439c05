WITH cells AS (
    SELECT feed, name, object ->> name AS value FROM (SELECT *, unnest(json_keys(object)) AS name FROM feed_rows)
), rule_sets AS (
    SELECT source_id, coalesce(dq_rules, '') AS text,
           CASE WHEN json_valid(text) AND ltrim(text) LIKE '{%' THEN text::JSON END AS rules
    FROM sources WHERE is_active AND source_id IN (SELECT feed FROM feed_rows)
), checks AS (
    SELECT source_id, rules, 'null_check' AS kind, unnest(rules ->> '$.null_cols[*]') AS name FROM rule_sets
    UNION SELECT source_id, rules, 'range_check', unnest(json_keys(rules, 'value_ranges')) FROM rule_sets
    UNION SELECT source_id, rules, 'referential', unnest(json_keys(rules, 'referential')) FROM rule_sets
), described AS (
    SELECT source_id, kind, name, (rules -> 'value_ranges' -> name ->> 'min')::DOUBLE AS low,
           (rules -> 'value_ranges' -> name ->> 'max')::DOUBLE AS high, rules -> 'referential' ->> name AS lookup
    FROM checks
), faulty AS (
    SELECT source_id FROM rule_sets WHERE text != '' AND rules IS NULL
    UNION SELECT source_id FROM described
    WHERE source_id || '.' || name NOT IN (SELECT feed || '.' || name FROM cells)
       OR lookup NOT IN (SELECT feed || '.' || name FROM cells)
), judged AS (
    SELECT source_id, kind, name,
           if(trim(value, ' ') SIMILAR TO '-?[0-9]+([.][0-9]+)?' OR name = 'tax_rate', try_cast(value AS DOUBLE), NULL)
               AS number,
           CASE kind WHEN 'null_check' THEN value IS NULL
                     WHEN 'range_check' THEN number < low OR number > high
                     ELSE lookup || '=' || value NOT IN (
                         SELECT feed || '.' || name || '=' || value FROM cells WHERE value IS NOT NULL) END AS broken
    FROM described JOIN cells USING (name) WHERE feed = source_id
), results AS (
    SELECT source_id, kind || ':' || name AS check_name, count(*) FILTER (broken) AS observed, observed = 0 AS passed
    FROM judged GROUP BY source_id, check_name
    UNION ALL
    SELECT source_id, 'min_row_count', count(*), count(*) >= any_value(rules ->> 'min_rows')::DOUBLE
    FROM rule_sets JOIN feed_rows ON feed = source_id WHERE (rules ->> 'min_rows') IS NOT NULL GROUP BY source_id)
SELECT source_id, coalesce(check_name, 'no_rules') AS check_name, observed, coalesce(passed, true) AS passed,
       bool_and(coalesce(passed, true)) OVER (PARTITION BY source_id) AS source_passed
FROM rule_sets LEFT JOIN results USING (source_id) ANTI JOIN faulty USING (source_id)
UNION ALL
SELECT source_id, 'rule_error', NULL, false, false FROM faulty
