-- Transactions dated after their landing time, with the gap in hours.
SELECT transaction_id, account_id, transaction_ts, ingest_ts, source_file,
  (epoch_us(transaction_ts) - epoch_us(ingest_ts)) / 3600000000.0 AS skew_hours
FROM txns WHERE transaction_ts > ingest_ts
