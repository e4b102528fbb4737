-- Every transaction with the owner named by the newest account version up to then, or else by the first.
WITH version AS (
  SELECT account_id, updated_ts, MIN(customer_id) AS owner_id,
    COUNT(DISTINCT customer_id) + (COUNT(*) > COUNT(customer_id))::INT > 1 AS ambiguous
  FROM accounts WHERE account_id IS NOT NULL GROUP BY account_id, updated_ts
),
txn AS (SELECT *, ROW_NUMBER() OVER () AS n FROM txns),
chosen AS (
  SELECT n, COALESCE(MAX(updated_ts) FILTER (WHERE updated_ts <= transaction_ts), MIN(updated_ts)) AS updated_ts
  FROM txn JOIN version USING (account_id) GROUP BY n
),
judged AS (
  SELECT t.*, v.owner_id AS named, CASE
      WHEN c.n IS NULL THEN 'no_account' WHEN transaction_ts IS NULL THEN 'no_time' WHEN v.ambiguous THEN 'ambiguous'
      WHEN c.updated_ts <= transaction_ts THEN 'in_force' ELSE 'first_version' END AS basis
  FROM txn t LEFT JOIN chosen c ON c.n = t.n
  LEFT JOIN version v ON v.account_id = t.account_id AND v.updated_ts = c.updated_ts
),
answered AS (SELECT *, CASE WHEN basis IN ('in_force', 'first_version') THEN named END AS owner_id FROM judged)
SELECT transaction_id, account_id, customer_id, amount, currency, transaction_ts, owner_id, basis,
  owner_id IS NOT NULL AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = answered.owner_id) AS owner_known
FROM answered
