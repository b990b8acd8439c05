SELECT journal_id, count(*) AS line_count, count(*) - count(amount) AS null_amounts,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS debit, coalesce(-sum(amount) FILTER (amount < 0), 0) AS credit,
       debit - credit AS imbalance, list(line_no::BIGINT ORDER BY line_no) != range(1, line_count + 1) AS has_gap
FROM current_lines
GROUP BY journal_id
HAVING imbalance != 0 OR null_amounts > 0
