SELECT landed_at::DATE AS landed_on, count(*) AS row_count, count(*) - count(journal_id) AS null_journal_ids,
       count(*) - count(account_code) AS null_account_codes, count(*) FILTER (abs(amount) > 9999999) AS out_of_range,
       null_journal_ids + null_account_codes + out_of_range = 0 AND row_count >= 500 AS passed
FROM gl_transactions
GROUP BY landed_on
