-- What each table loses to copies, its own errors and parents that are held back.
WITH c AS (SELECT DISTINCT * FROM customers),
s AS (SELECT DISTINCT * FROM sanctions_list),
k AS (SELECT DISTINCT *, status = 'closed' AND COALESCE(closing_reason, '') = '' AS bad FROM cases),
a AS (SELECT DISTINCT *, customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers
        WHERE customer_id IS NOT NULL) AS bad FROM accounts),
t0 AS (SELECT DISTINCT * FROM txns),
t1 AS (SELECT *, COUNT(*) OVER (PARTITION BY transaction_id, CAST(timezone('UTC', transaction_ts) AS DATE)) AS versions FROM t0),
t2 AS (SELECT *, transaction_id IS NULL OR account_id IS NULL OR customer_id IS NULL OR amount IS NULL
    OR transaction_ts IS NULL OR COALESCE(currency, '') = '' OR amount <= 0 OR versions > 1
    OR NOT EXISTS (SELECT 1 FROM accounts x WHERE x.account_id = t1.account_id) AS bad FROM t1),
t AS (SELECT *, NOT bad AND NOT EXISTS (SELECT 1 FROM a WHERE a.account_id = t2.account_id AND NOT a.bad) AS lost FROM t2),
l1 AS (SELECT DISTINCT * FROM alerts),
l2 AS (SELECT *, transaction_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM txns x WHERE x.transaction_id = l1.transaction_id) AS bad FROM l1),
l AS (SELECT *, NOT bad AND transaction_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM t WHERE t.transaction_id = l2.transaction_id AND NOT t.bad AND NOT t.lost) AS lost FROM l2),
counts AS (
  SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM customers) AS input_cnt, COUNT(*) AS kept, 0 AS error_cnt, 0 AS orphaned_cnt FROM c
  UNION ALL SELECT 'sanctions_list', (SELECT COUNT(*) FROM sanctions_list), COUNT(*), 0, 0 FROM s
  UNION ALL SELECT 'cases', (SELECT COUNT(*) FROM cases), COUNT(*), COUNT(*) FILTER (WHERE bad), 0 FROM k
  UNION ALL SELECT 'accounts', (SELECT COUNT(*) FROM accounts), COUNT(*), COUNT(*) FILTER (WHERE bad), 0 FROM a
  UNION ALL SELECT 'txns', (SELECT COUNT(*) FROM txns), COUNT(*), COUNT(*) FILTER (WHERE bad), COUNT(*) FILTER (WHERE lost) FROM t
  UNION ALL SELECT 'alerts', (SELECT COUNT(*) FROM alerts), COUNT(*), COUNT(*) FILTER (WHERE bad), COUNT(*) FILTER (WHERE lost) FROM l
)
SELECT table_name, input_cnt, input_cnt - kept AS copy_cnt, error_cnt, orphaned_cnt,
  kept - error_cnt - orphaned_cnt AS published_cnt
FROM counts
