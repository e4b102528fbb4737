-- Newest sanctions load against the run date, two days allowed.
WITH m AS (SELECT MAX(load_date) AS max_load_dt FROM sanctions_list)
SELECT DATE '{run_date}' - max_load_dt <= 2 AS check_pass,
       CAST(DATE '{run_date}' - max_load_dt AS DOUBLE) AS metric_value,
       'max_load_dt=' || CAST(max_load_dt AS VARCHAR) || ', lag_days='
         || CAST(DATE '{run_date}' - max_load_dt AS VARCHAR) || ', allowed_lag_days<=2' AS details
FROM m
