-- Newest UTC transaction date against the run date.
WITH m AS (SELECT MAX(CAST(timezone('UTC', transaction_ts) AS DATE)) AS max_dt FROM txns)
SELECT max_dt >= DATE '{run_date}' AS check_pass,
       CAST(DATE '{run_date}' - max_dt AS DOUBLE) AS metric_value,
       'max_dt=' || CAST(max_dt AS VARCHAR) || ', run_date={run_date}, lag_days='
         || CAST(DATE '{run_date}' - max_dt AS VARCHAR) AS details
FROM m
