-- Transactions dated on the run date.
SELECT n > 0 AS check_pass, CAST(n AS DOUBLE) AS metric_value,
       'today_cnt=' || CAST(n AS VARCHAR) || ', run_date={run_date}' AS details
FROM (SELECT COUNT(*) AS n FROM txns
      WHERE CAST(timezone('UTC', transaction_ts) AS DATE) = DATE '{run_date}')
