-- Account rows whose owner is NULL or unknown.
WITH c AS (SELECT COUNT(*) AS n FROM accounts a
           WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id))
SELECT n = 0 AS check_pass, CAST(n AS DOUBLE) AS metric_value,
       'bad_accounts_customer_fk_cnt=' || CAST(n AS VARCHAR) AS details
FROM c
