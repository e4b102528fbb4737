-- Day movements whose stated customer differs from the booking account's newest owner up to that day.
WITH owner AS (
  SELECT account_id, customer_id AS owner_customer_id FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY updated_ts DESC NULLS LAST,
      customer_id DESC NULLS LAST, account_type DESC NULLS LAST, status DESC NULLS LAST,
      opened_date DESC NULLS LAST) AS rn
    FROM accounts WHERE account_id IS NOT NULL AND CAST(timezone('UTC', updated_ts) AS DATE) <= DATE '{run_date}'
  ) WHERE rn = 1 AND customer_id IS NOT NULL
)
SELECT DATE '{run_date}' AS run_date, t.account_id, o.owner_customer_id, t.customer_id,
  COUNT(*) AS txn_cnt, SUM(t.amount) AS total_amount,
  MIN(t.transaction_ts) AS first_ts, MAX(t.transaction_ts) AS last_ts
FROM txns t JOIN owner o ON o.account_id = t.account_id
WHERE CAST(timezone('UTC', t.transaction_ts) AS DATE) = DATE '{run_date}'
  AND t.customer_id IS NOT NULL AND t.customer_id <> o.owner_customer_id
GROUP BY t.account_id, o.owner_customer_id, t.customer_id
