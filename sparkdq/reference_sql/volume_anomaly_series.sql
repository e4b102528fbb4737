-- Both volume checks for every date of a range, from a trailing window over daily counts.
WITH daily AS (
  SELECT 'general__rowcount_anomaly_7d' AS check_name, CAST(timezone('UTC', transaction_ts) AS DATE) AS dt, COUNT(*) AS cnt
  FROM txns WHERE transaction_ts IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'general__alert_volume_anomaly_7d', CAST(timezone('UTC', alert_ts) AS DATE), COUNT(*)
  FROM alerts WHERE alert_ts IS NOT NULL GROUP BY 2),
w AS (SELECT check_name, dt, cnt,
             COALESCE(AVG(cnt) OVER (PARTITION BY check_name ORDER BY dt
                      RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS avg_7d
      FROM daily),
s AS (SELECT *, CASE WHEN avg_7d = 0 THEN 0.0 ELSE abs(cnt - avg_7d) / avg_7d END AS ratio FROM w
      WHERE dt BETWEEN DATE '{start}' AND DATE '{end}')
SELECT dt AS run_date, check_name, ratio <= 0.30 AS check_pass, CAST(ratio AS DOUBLE) AS metric_value,
       cnt AS today_cnt, CAST(avg_7d AS DOUBLE) AS avg_7d
FROM s
