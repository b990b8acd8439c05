WITH tidy AS (
    SELECT DISTINCT record_id, nullif(trim(COLUMNS(* EXCLUDE (record_id, landed_at)), ' '), '') FROM expense_claims
), typed AS (
    SELECT *, if(claim_no SIMILAR TO '[0-9]{1,18}', try_cast(claim_no AS BIGINT), NULL) AS number,
           CASE WHEN claim_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' THEN try_strptime(claim_date, '%Y-%m-%d')
                WHEN claim_date SIMILAR TO '[0-9]{2}/[0-9]{2}/[0-9]{4}' THEN try_strptime(claim_date, '%m/%d/%Y')
                WHEN claim_date SIMILAR TO '[0-9]{8}' THEN try_strptime(claim_date, '%Y%m%d') END::DATE AS day,
           regexp_replace(amount, '^\((.*)\)$', '-\1') AS signed,
           if(signed SIMILAR TO '[$-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)([.][0-9]+)?',
              try_cast(regexp_replace(signed, '[$,]', '', 'g') AS DECIMAL(18, 2)), NULL) AS money,
           CASE WHEN lower(approved) IN ('y', 'yes', 'true', '1') THEN true
                WHEN lower(approved) IN ('n', 'no', 'false', '0') THEN false END AS flag
    FROM tidy)
SELECT record_id, number AS claim_no, upper(employee_ref) AS employee_ref, day AS claim_date, money AS amount,
       upper(account_code) AS account_code, flag AS approved, note,
       concat_ws(',',
                 if(t.claim_no IS NOT NULL AND number IS NULL, 'claim_no', NULL),
                 if(t.claim_date IS NOT NULL AND day IS NULL, 'claim_date', NULL),
                 if(t.amount IS NOT NULL AND money IS NULL, 'amount', NULL),
                 if(t.approved IS NOT NULL AND flag IS NULL, 'approved', NULL)) AS rejected_columns
FROM typed t
