-- Alike movements with several ids, each at most five minutes after the one before.
WITH opened AS (
  SELECT *, COALESCE(transaction_ts - LAG(transaction_ts) OVER alike > INTERVAL 5 MINUTE, TRUE)::INT AS opens
  FROM txns WHERE transaction_id IS NOT NULL AND transaction_ts IS NOT NULL
  WINDOW alike AS (PARTITION BY account_id, customer_id, amount, currency, direction, channel,
    counterparty_name, counterparty_country ORDER BY transaction_ts)
),
numbered AS (
  SELECT *, SUM(opens) OVER (PARTITION BY account_id, customer_id, amount, currency, direction, channel,
    counterparty_name, counterparty_country ORDER BY transaction_ts) AS number
  FROM opened
),
grouped AS (
  SELECT *, DENSE_RANK() OVER (ORDER BY account_id, customer_id, amount, currency, direction, channel,
    counterparty_name, counterparty_country, number) AS grp
  FROM numbered
),
found AS (
  SELECT grp, COUNT(DISTINCT transaction_id) AS id_cnt, MIN(transaction_ts) AS first_ts,
    ARG_MIN(transaction_id, (transaction_ts, transaction_id)) AS original_id
  FROM grouped GROUP BY grp
)
SELECT transaction_id, account_id, amount, currency, transaction_ts, original_id, first_ts, id_cnt
FROM grouped JOIN found USING (grp) WHERE id_cnt > 1
