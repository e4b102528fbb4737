-- Non-positive amounts plus blank currencies among the day's transactions.
WITH c AS (SELECT COUNT(*) FILTER (WHERE amount <= 0) AS a,
                  COUNT(*) FILTER (WHERE currency IS NULL OR currency = '') AS b
           FROM txns WHERE CAST(timezone('UTC', transaction_ts) AS DATE) = DATE '{run_date}')
SELECT a + b = 0 AS check_pass, CAST(a + b AS DOUBLE) AS metric_value,
       'bad_cnt=' || CAST(a + b AS VARCHAR) || ', non_positive_amt_cnt=' || CAST(a AS VARCHAR)
         || ', missing_ccy_cnt=' || CAST(b AS VARCHAR) AS details
FROM c
