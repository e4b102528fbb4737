-- The declared transaction columns of the run date.
SELECT transaction_id, account_id, customer_id, amount, currency, transaction_ts FROM txns
WHERE CAST(timezone('UTC', transaction_ts) AS DATE) = DATE '{run_date}'
