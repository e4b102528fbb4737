-- Day alerts with a transaction id that matches no transaction.
WITH c AS (SELECT COUNT(*) AS n FROM alerts l
           WHERE CAST(timezone('UTC', l.alert_ts) AS DATE) = DATE '{run_date}'
             AND l.transaction_id IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM txns t WHERE t.transaction_id = l.transaction_id))
SELECT n = 0 AS check_pass, CAST(n AS DOUBLE) AS metric_value,
       'orphan_alert_txn_cnt=' || CAST(n AS VARCHAR) AS details
FROM c
