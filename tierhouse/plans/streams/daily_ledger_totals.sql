SELECT posting_date, entity_code, account_type, count(*) AS line_count, coalesce(sum(amount), 0) AS net
FROM current_lines LEFT JOIN gl_accounts USING (account_code)
GROUP BY posting_date, entity_code, account_type
