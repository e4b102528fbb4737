-- Day rows minus distinct non-NULL ids of the day.
WITH c AS (SELECT COUNT(*) AS t, COUNT(DISTINCT transaction_id) AS n FROM txns
           WHERE CAST(timezone('UTC', transaction_ts) AS DATE) = DATE '{run_date}')
SELECT t - n = 0 AS check_pass, CAST(t - n AS DOUBLE) AS metric_value,
       'dup_cnt=' || CAST(t - n AS VARCHAR) || ', total_cnt=' || CAST(t AS VARCHAR)
         || ', distinct_cnt=' || CAST(n AS VARCHAR) AS details
FROM c
