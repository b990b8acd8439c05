WITH states AS (
    SELECT 'old' AS state, upper(nullif(trim(account_code, ' '), '')) AS account_code, posting_date, amount
    FROM gl_transactions WHERE journal_id IS NOT NULL AND line_no IS NOT NULL AND landed_at < '2025-12-01'
    QUALIFY row_number() OVER (PARTITION BY journal_id, line_no ORDER BY record_id DESC) = 1
    UNION ALL
    SELECT 'new', account_code, posting_date, amount FROM current_lines)
SELECT account_code, date_trunc('month', posting_date)::DATE AS month_start,
       count(*) FILTER (state = 'old') AS old_lines, count(*) FILTER (state = 'new') AS new_lines,
       coalesce(sum(amount) FILTER (state = 'old'), 0) AS old_net,
       coalesce(sum(amount) FILTER (state = 'new'), 0) AS new_net
FROM states
GROUP BY account_code, month_start
HAVING old_lines != new_lines OR old_net != new_net
