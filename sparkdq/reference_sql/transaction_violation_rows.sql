-- One row per day transaction and blocking row rule it breaks.
WITH d AS (SELECT * FROM txns WHERE CAST(timezone('UTC', transaction_ts) AS DATE) = DATE '{run_date}'),
dup AS (SELECT transaction_id FROM d WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2),
cols AS (SELECT transaction_id, account_id, customer_id, amount, currency, transaction_ts, direction, channel,
                counterparty_name, counterparty_country, ingest_ts, source_file FROM d)
SELECT *, 'null_transaction_id' AS rule FROM cols WHERE transaction_id IS NULL
UNION ALL SELECT *, 'null_account_id' FROM cols WHERE account_id IS NULL
UNION ALL SELECT *, 'null_customer_id' FROM cols WHERE customer_id IS NULL
UNION ALL SELECT *, 'null_amount' FROM cols WHERE amount IS NULL
UNION ALL SELECT *, 'blank_currency' FROM cols WHERE currency IS NULL OR currency = ''
UNION ALL SELECT *, 'non_positive_amount' FROM cols WHERE amount <= 0
UNION ALL SELECT *, 'duplicate_transaction_id' FROM cols WHERE transaction_id IN (SELECT transaction_id FROM dup)
UNION ALL SELECT *, 'orphan_account' FROM cols c
  WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = c.account_id)
