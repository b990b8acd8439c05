WITH RECURSIVE subtrees(account_code, member) AS (
    SELECT account_code, account_code FROM gl_accounts
    UNION
    SELECT s.account_code, a.account_code FROM subtrees s JOIN gl_accounts a ON a.parent_code = s.member)
SELECT s.account_code, account_name, count(DISTINCT member) AS subtree_accounts,
       coalesce(sum(amount) FILTER (member = s.account_code), 0) AS own_net, count(record_id) AS total_lines,
       coalesce(sum(amount), 0) AS total_net
FROM subtrees s JOIN gl_accounts USING (account_code) LEFT JOIN current_lines l ON l.account_code = member
GROUP BY s.account_code, account_name
