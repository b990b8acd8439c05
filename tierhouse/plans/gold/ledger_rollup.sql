SELECT CASE grouping(account_code, month_start) WHEN 0 THEN 'month' WHEN 1 THEN 'account' ELSE 'total' END AS grain,
       account_code, month_start, count(*) AS line_count, coalesce(sum(amount) FILTER (amount > 0), 0) AS debit,
       coalesce(-sum(amount) FILTER (amount < 0), 0) AS credit, debit - credit AS net
FROM (SELECT *, date_trunc('month', posting_date)::DATE AS month_start FROM current_lines)
GROUP BY ROLLUP (account_code, month_start)
