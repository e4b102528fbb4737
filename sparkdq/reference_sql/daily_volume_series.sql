-- Rows per UTC date of transactions and alerts.
SELECT 'txns' AS table_name, CAST(timezone('UTC', transaction_ts) AS DATE) AS dt, COUNT(*) AS row_cnt
FROM txns WHERE transaction_ts IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'alerts', CAST(timezone('UTC', alert_ts) AS DATE), COUNT(*) FROM alerts WHERE alert_ts IS NOT NULL GROUP BY 2
