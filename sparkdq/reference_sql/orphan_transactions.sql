-- Day transactions whose account is NULL or unknown.
SELECT transaction_id, account_id, customer_id, amount, currency, transaction_ts FROM txns t
WHERE CAST(timezone('UTC', transaction_ts) AS DATE) = DATE '{run_date}'
  AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = t.account_id)
