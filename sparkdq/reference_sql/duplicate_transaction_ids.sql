-- Ids on two or more day rows, with exact-copy count and time span.
WITH d AS (SELECT * FROM txns WHERE CAST(timezone('UTC', transaction_ts) AS DATE) = DATE '{run_date}'
           AND transaction_id IS NOT NULL)
SELECT transaction_id, COUNT(*) AS row_cnt,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM d d2 WHERE d2.transaction_id = d.transaction_id)) AS distinct_row_cnt,
       MIN(transaction_ts) AS first_ts, MAX(transaction_ts) AS last_ts
FROM d GROUP BY transaction_id HAVING COUNT(*) >= 2
