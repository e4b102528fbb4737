-- Share of customers without a know-your-customer status.
WITH c AS (SELECT COUNT(*) AS t, COUNT(*) FILTER (WHERE kyc_status IS NULL OR kyc_status = '') AS b FROM customers),
r AS (SELECT t, b, CASE WHEN t = 0 THEN 0.0 ELSE b / t END AS rate FROM c)
SELECT rate <= 0.05 AS check_pass, CAST(rate AS DOUBLE) AS metric_value,
       'kyc_missing_rate=' || CAST(CAST(rate AS DECIMAL(24,6)) AS VARCHAR) || ', bad_cnt=' || CAST(b AS VARCHAR)
         || ', total_cnt=' || CAST(t AS VARCHAR) || ', threshold=0.05' AS details
FROM r
