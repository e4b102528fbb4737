-- Nearest-rank 99th percentile of the day's non-NULL amounts.
WITH a AS (SELECT amount FROM txns
           WHERE CAST(timezone('UTC', transaction_ts) AS DATE) = DATE '{run_date}' AND amount IS NOT NULL),
k AS (SELECT CAST(CEIL(COUNT(*) * 0.99) AS BIGINT) AS k FROM a),
r AS (SELECT amount, ROW_NUMBER() OVER (ORDER BY amount) AS rk FROM a),
p AS (SELECT MAX(amount) AS p FROM r WHERE rk = (SELECT k FROM k))
SELECT COALESCE(p <= 10000, TRUE) AS check_pass, CAST(p AS DOUBLE) AS metric_value,
       'p99_amt=' || CAST(CAST(p AS DECIMAL(24,6)) AS VARCHAR) || ', threshold=10000.00' AS details
FROM p
