SELECT entity_code, account_code, month_start,
       coalesce(sum(amount) FILTER (posting_date < month_start), 0) AS opening,
       coalesce(sum(amount) FILTER (date_trunc('month', posting_date) = month_start AND amount > 0), 0) AS debit,
       coalesce(-sum(amount) FILTER (date_trunc('month', posting_date) = month_start AND amount < 0), 0) AS credit,
       opening + debit - credit AS closing
FROM current_lines, (SELECT make_date(2025, range, 1) AS month_start FROM range(1, 13))
WHERE posting_date < '2026-01-01'
GROUP BY entity_code, account_code, month_start
