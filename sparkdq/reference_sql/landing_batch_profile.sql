-- Per landing batch: rows, rows breaking any blocking row rule, landing and event time spans.
SELECT source_file, COUNT(*) AS row_cnt,
  COUNT(*) FILTER (WHERE transaction_id IS NULL OR account_id IS NULL OR customer_id IS NULL
    OR amount IS NULL OR transaction_ts IS NULL OR currency IS NULL OR currency = ''
    OR amount <= 0) AS bad_row_cnt,
  MIN(ingest_ts) AS first_ingest_ts, MAX(ingest_ts) AS last_ingest_ts,
  MIN(transaction_ts) AS min_transaction_ts, MAX(transaction_ts) AS max_transaction_ts
FROM txns GROUP BY source_file
