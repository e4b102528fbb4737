-- Combinations of values under which a row rule is broken more often than under any part of them.
WITH flat AS (
  SELECT channel, direction, counterparty_country, source_file, CAST(transaction_ts AS DATE) AS transaction_date,
    transaction_id IS NULL AS null_transaction_id, account_id IS NULL AS null_account_id,
    customer_id IS NULL AS null_customer_id, amount IS NULL AS null_amount,
    currency IS NULL OR currency = '' AS blank_currency, COALESCE(amount <= 0, FALSE) AS non_positive_amount
  FROM txns
),
long AS (
  UNPIVOT (
    SELECT channel, direction, counterparty_country, source_file, transaction_date,
      GROUPING(channel, direction, counterparty_country, source_file, transaction_date) AS free, COUNT(*) AS n,
      SUM(null_transaction_id::INT) AS null_transaction_id, SUM(null_account_id::INT) AS null_account_id,
      SUM(null_customer_id::INT) AS null_customer_id, SUM(null_amount::INT) AS null_amount,
      SUM(blank_currency::INT) AS blank_currency, SUM(non_positive_amount::INT) AS non_positive_amount
    FROM flat GROUP BY CUBE (channel, direction, counterparty_country, source_file, transaction_date)
  ) ON null_transaction_id, null_account_id, null_customer_id, null_amount, blank_currency, non_positive_amount
  INTO NAME rule VALUE k
),
combos AS (
  SELECT l.*, t.n AS all_n, t.k AS all_k FROM long l JOIN long t ON t.rule = l.rule AND t.free = 31
  WHERE l.free < 31 AND l.k >= 10 AND 100 * l.k >= t.k
)
SELECT rule,
  CONCAT_WS(',', CASE WHEN free & 16 = 0 THEN 'channel' END, CASE WHEN free & 8 = 0 THEN 'direction' END,
    CASE WHEN free & 4 = 0 THEN 'counterparty_country' END, CASE WHEN free & 2 = 0 THEN 'source_file' END,
    CASE WHEN free & 1 = 0 THEN 'transaction_date' END) AS fixed_columns,
  channel, direction, counterparty_country, source_file, transaction_date,
  n AS row_cnt, k::BIGINT AS fail_cnt, (k / n) / (all_k / all_n) AS lift
FROM combos c
WHERE k * all_n > n * all_k AND k * all_n - n * all_k >= 3 * SQRT(n::DOUBLE * all_k * (all_n - all_k))
  AND NOT EXISTS (
    SELECT 1 FROM combos p
    WHERE p.rule = c.rule AND p.free <> c.free AND p.free & c.free = c.free AND p.k * c.n >= c.k * p.n
      AND (p.free & 16 > 0 OR p.channel IS NOT DISTINCT FROM c.channel)
      AND (p.free & 8 > 0 OR p.direction IS NOT DISTINCT FROM c.direction)
      AND (p.free & 4 > 0 OR p.counterparty_country IS NOT DISTINCT FROM c.counterparty_country)
      AND (p.free & 2 > 0 OR p.source_file IS NOT DISTINCT FROM c.source_file)
      AND (p.free & 1 > 0 OR p.transaction_date IS NOT DISTINCT FROM c.transaction_date)
  )
