WITH quarters AS (
    SELECT date_trunc('quarter', landed_at) AS quarter, row_number() OVER (ORDER BY quarter) - 1 AS version
    FROM gl_transactions GROUP BY quarter
), contents AS (
    SELECT version, upper(nullif(trim(account_code, ' '), '')) AS account_code, amount
    FROM quarters JOIN gl_transactions ON date_trunc('quarter', landed_at) <= quarter
    WHERE journal_id IS NOT NULL AND line_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY version, journal_id, line_no ORDER BY record_id DESC) = 1)
SELECT version, account_code, count(*) AS line_count, coalesce(sum(amount), 0) AS net
FROM contents
GROUP BY version, account_code
