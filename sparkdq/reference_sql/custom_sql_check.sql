-- Alerts without a firing time, labelled as a suite row.
SELECT DATE '{run_date}' AS run_date, 'custom__alerts_missing_ts' AS check_name, 'WARN' AS severity,
       'alerts_missing_ts_cnt' AS metric_name, n = 0 AS check_pass, CAST(n AS DOUBLE) AS metric_value,
       'alerts_missing_ts_cnt=' || CAST(n AS VARCHAR) AS details
FROM (SELECT COUNT(*) FILTER (WHERE alert_ts IS NULL) AS n FROM alerts)
