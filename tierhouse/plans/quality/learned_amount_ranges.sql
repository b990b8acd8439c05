WITH ranges AS (
    SELECT account_code, count(*) AS training_lines,
           list(amount ORDER BY amount)[(count(*) + 99) // 100] AS min_value,
           list(amount ORDER BY amount)[(99 * count(*) + 99) // 100] AS max_value
    FROM current_lines WHERE amount IS NOT NULL AND landed_at < '2025-10-01'
    GROUP BY account_code HAVING training_lines >= 30)
SELECT account_code, training_lines, min_value, max_value,
       count(amount) FILTER (landed_at >= '2025-10-01') AS checked_lines,
       count(*) FILTER (landed_at >= '2025-10-01' AND amount NOT BETWEEN min_value AND max_value) AS violations
FROM ranges JOIN current_lines USING (account_code)
GROUP BY account_code, training_lines, min_value, max_value
