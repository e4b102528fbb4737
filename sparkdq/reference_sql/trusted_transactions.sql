-- Transactions without a missing or wrong field, an unknown account or a conflicting version.
WITH versions AS (
  SELECT DISTINCT *, CAST(timezone('UTC', transaction_ts) AS DATE) AS dt FROM txns
)
SELECT transaction_id, account_id, customer_id, amount, currency, transaction_ts, direction, channel,
  counterparty_name, counterparty_country, ingest_ts, source_file
FROM versions
WHERE customer_id IS NOT NULL AND amount > 0 AND currency <> ''
  AND account_id IN (SELECT account_id FROM accounts)
  AND (transaction_id, dt) IN (SELECT (transaction_id, dt) FROM versions
                               WHERE transaction_id IS NOT NULL AND dt IS NOT NULL
                               GROUP BY transaction_id, dt HAVING COUNT(*) = 1)
