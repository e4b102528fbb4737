-- Day transactions whose account is NULL or unknown.
WITH c AS (SELECT COUNT(*) AS n FROM txns t
           WHERE CAST(timezone('UTC', t.transaction_ts) AS DATE) = DATE '{run_date}'
             AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id))
SELECT n = 0 AS check_pass, CAST(n AS DOUBLE) AS metric_value,
       'orphan_txn_account_cnt=' || CAST(n AS VARCHAR) AS details
FROM c
