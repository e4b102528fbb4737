-- Newest date of every dated column against the run date.
WITH m AS (
  SELECT 'txns' AS table_name, 'transaction_ts' AS column_name, MAX(CAST(timezone('UTC', transaction_ts) AS DATE)) AS max_dt, 0 AS allowed_lag_days FROM txns
  UNION ALL SELECT 'alerts', 'alert_ts', MAX(CAST(timezone('UTC', alert_ts) AS DATE)), 0 FROM alerts
  UNION ALL SELECT 'cases', 'opened_ts', MAX(CAST(timezone('UTC', opened_ts) AS DATE)), 0 FROM cases
  UNION ALL SELECT 'accounts', 'updated_ts', MAX(CAST(timezone('UTC', updated_ts) AS DATE)), 0 FROM accounts
  UNION ALL SELECT 'sanctions_list', 'load_date', MAX(load_date), 2 FROM sanctions_list)
SELECT table_name, column_name, max_dt, CAST(DATE '{run_date}' - max_dt AS INTEGER) AS lag_days,
       allowed_lag_days, DATE '{run_date}' - max_dt <= allowed_lag_days AS check_pass
FROM m
