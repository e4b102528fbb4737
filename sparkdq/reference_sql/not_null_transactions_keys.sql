-- Missing key fields among the run date's transactions, summed over fields.
WITH d AS (SELECT * FROM txns WHERE CAST(timezone('UTC', transaction_ts) AS DATE) = DATE '{run_date}'),
c AS (
  SELECT COUNT(*) FILTER (WHERE transaction_id IS NULL) AS a,
         COUNT(*) FILTER (WHERE account_id IS NULL) AS b,
         COUNT(*) FILTER (WHERE customer_id IS NULL) AS c,
         COUNT(*) FILTER (WHERE amount IS NULL) AS e,
         COUNT(*) FILTER (WHERE currency IS NULL OR currency = '') AS f,
         COUNT(*) FILTER (WHERE transaction_ts IS NULL) AS g
  FROM d)
SELECT a + b + c + e + f + g = 0 AS check_pass,
       CAST(a + b + c + e + f + g AS DOUBLE) AS metric_value,
       'bad_cnt=' || CAST(a + b + c + e + f + g AS VARCHAR) || ', null_transaction_id=' || CAST(a AS VARCHAR)
         || ', null_account_id=' || CAST(b AS VARCHAR) || ', null_customer_id=' || CAST(c AS VARCHAR)
         || ', null_amount=' || CAST(e AS VARCHAR) || ', null_currency=' || CAST(f AS VARCHAR)
         || ', null_transaction_ts=' || CAST(g AS VARCHAR) AS details
FROM c
