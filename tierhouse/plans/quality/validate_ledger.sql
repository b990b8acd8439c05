WITH checks(check_name, observed, counted) AS (
    SELECT 'null_check:journal_id', count(*) - count(journal_id), 'nulls in ''journal_id''' FROM gl_transactions
    UNION ALL
    SELECT 'null_check:account_code', count(*) - count(account_code), 'nulls in ''account_code''' FROM gl_transactions
    UNION ALL
    SELECT 'min_row_count', count(*), 'rows found, minimum: 500' FROM gl_transactions
    UNION ALL
    SELECT 'range_check:amount', count(*), 'values outside range in ''amount'''
    FROM gl_transactions WHERE abs(amount) > 9999999)
SELECT check_name, observed, if(check_name = 'min_row_count', observed >= 500, observed = 0) AS passed,
       observed || ' ' || counted AS detail, 4 AS total_checks, bool_and(passed) OVER () AS suite_passed
FROM checks
