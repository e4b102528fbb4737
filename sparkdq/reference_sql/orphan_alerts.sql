-- Day alerts whose transaction id matches no transaction.
SELECT alert_id, transaction_id, alert_ts, rule_code FROM alerts l
WHERE CAST(timezone('UTC', alert_ts) AS DATE) = DATE '{run_date}' AND transaction_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM txns t WHERE t.transaction_id = l.transaction_id)
