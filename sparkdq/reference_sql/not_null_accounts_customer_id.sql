-- Account rows without an owner.
WITH c AS (SELECT COUNT(*) FILTER (WHERE customer_id IS NULL) AS n FROM accounts)
SELECT n = 0 AS check_pass, CAST(n AS DOUBLE) AS metric_value,
       'null_accounts_customer_id_cnt=' || CAST(n AS VARCHAR) AS details
FROM c
