WITH starts AS (
    SELECT * FROM customer_changes
    QUALIFY [credit_limit] IS DISTINCT FROM lag([credit_limit]) OVER (PARTITION BY customer_id ORDER BY changed_at))
SELECT customer_id, changed_at AS valid_from, credit_limit,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to, valid_to IS NULL AS is_current
FROM starts
