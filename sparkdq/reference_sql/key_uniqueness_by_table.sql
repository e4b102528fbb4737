-- Whole-table uniqueness of each id column.
WITH c AS (
  SELECT 'txns' AS table_name, 'transaction_id' AS column_name, COUNT(*) AS total_cnt,
         COUNT(*) FILTER (WHERE transaction_id IS NULL) AS null_cnt, COUNT(DISTINCT transaction_id) AS distinct_cnt FROM txns
  UNION ALL SELECT 'accounts', 'account_id', COUNT(*), COUNT(*) FILTER (WHERE account_id IS NULL), COUNT(DISTINCT account_id) FROM accounts
  UNION ALL SELECT 'customers', 'customer_id', COUNT(*), COUNT(*) FILTER (WHERE customer_id IS NULL), COUNT(DISTINCT customer_id) FROM customers
  UNION ALL SELECT 'alerts', 'alert_id', COUNT(*), COUNT(*) FILTER (WHERE alert_id IS NULL), COUNT(DISTINCT alert_id) FROM alerts
  UNION ALL SELECT 'cases', 'case_id', COUNT(*), COUNT(*) FILTER (WHERE case_id IS NULL), COUNT(DISTINCT case_id) FROM cases
  UNION ALL SELECT 'sanctions_list', 'entry_id', COUNT(*), COUNT(*) FILTER (WHERE entry_id IS NULL), COUNT(DISTINCT entry_id) FROM sanctions_list)
SELECT table_name, column_name, total_cnt, null_cnt, distinct_cnt, total_cnt - distinct_cnt AS dup_cnt,
       total_cnt - distinct_cnt = 0 AS check_pass
FROM c
