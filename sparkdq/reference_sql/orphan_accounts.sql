-- Account rows with a NULL or unknown owner.
SELECT account_id, customer_id, status,
       CASE WHEN customer_id IS NULL THEN 'null_customer' ELSE 'unknown_customer' END AS reason
FROM accounts a WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = a.customer_id)
