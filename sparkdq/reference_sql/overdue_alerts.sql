-- Alerts whose transaction had not landed a day later, as far as the newest landing tells.
SELECT DISTINCT alert_id, transaction_id, alert_ts, alert_ts + INTERVAL 24 HOUR AS due_ts
FROM alerts a
WHERE transaction_id IS NOT NULL AND alert_ts IS NOT NULL
  AND alert_ts + INTERVAL 24 HOUR < (SELECT MAX(ingest_ts) FROM txns)
  AND NOT EXISTS (SELECT 1 FROM txns t
    WHERE t.transaction_id = a.transaction_id AND t.ingest_ts <= a.alert_ts + INTERVAL 24 HOUR)
