-- Newest version of every account; ties on updated_ts go to the greatest owner, type, status, date.
SELECT account_id, customer_id, account_type, status, opened_date, updated_ts, row_cnt FROM (
  SELECT *,
    COUNT(*) OVER (PARTITION BY account_id) AS row_cnt,
    ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY updated_ts DESC NULLS LAST,
      customer_id DESC NULLS LAST, account_type DESC NULLS LAST, status DESC NULLS LAST,
      opened_date DESC NULLS LAST) AS rn
  FROM accounts WHERE account_id IS NOT NULL
) WHERE rn = 1
