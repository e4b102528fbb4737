-- Per UTC transaction date: rows landing on a later or an earlier date, and the largest lag.
WITH r AS (
  SELECT CAST(timezone('UTC', transaction_ts) AS DATE) AS dt,
    CAST(timezone('UTC', ingest_ts) AS DATE) - CAST(timezone('UTC', transaction_ts) AS DATE) AS lag_days
  FROM txns WHERE transaction_ts IS NOT NULL AND ingest_ts IS NOT NULL
)
SELECT dt, COUNT(*) AS row_cnt,
  COUNT(*) FILTER (WHERE lag_days > 0) AS late_cnt,
  COUNT(*) FILTER (WHERE lag_days < 0) AS early_cnt,
  (COUNT(*) FILTER (WHERE lag_days > 0))::DOUBLE / COUNT(*) AS late_rate,
  MAX(lag_days) AS max_lag_days
FROM r GROUP BY dt
