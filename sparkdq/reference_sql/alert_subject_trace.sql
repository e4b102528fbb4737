-- Customers that each alert leads to, and the first table without a match.
SELECT a.alert_id, a.transaction_id, a.alert_ts,
  CASE WHEN COUNT(t.transaction_id) = 0 THEN 'txns' WHEN COUNT(k.account_id) = 0 THEN 'accounts'
       WHEN COUNT(c.customer_id) = 0 THEN 'customers' END AS broken_at,
  COUNT(DISTINCT c.customer_id) AS customer_cnt
FROM (SELECT DISTINCT alert_id, transaction_id, alert_ts FROM alerts) a
LEFT JOIN txns t ON t.transaction_id = a.transaction_id
LEFT JOIN accounts k ON k.account_id = t.account_id
LEFT JOIN customers c ON c.customer_id = k.customer_id
GROUP BY a.alert_id, a.transaction_id, a.alert_ts
