-- Cases with status exactly 'closed' and no reason.
WITH c AS (SELECT COUNT(*) FILTER (WHERE status = 'closed' AND (closing_reason IS NULL OR closing_reason = '')) AS n
           FROM cases)
SELECT n = 0 AS check_pass, CAST(n AS DOUBLE) AS metric_value,
       'closed_missing_reason_cnt=' || CAST(n AS VARCHAR) AS details
FROM c
