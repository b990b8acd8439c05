WITH starts AS (
    SELECT *, {'segment': segment, 'limit': credit_limit, 'country': address.country} AS tracked
    FROM customer_changes
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY changed_at))
SELECT customer_id, (row_number() OVER customer)::INT AS version_no, segment, credit_limit, address.country AS country,
       changed_at AS valid_from, lead(changed_at) OVER customer AS valid_to, valid_to IS NULL AS is_current
FROM starts
WINDOW customer AS (PARTITION BY customer_id ORDER BY changed_at)
