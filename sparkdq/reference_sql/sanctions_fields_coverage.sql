-- Share of sanctions rows lacking a name or a country.
WITH c AS (SELECT COUNT(*) AS t,
                  COUNT(*) FILTER (WHERE entity_name IS NULL OR entity_name = '' OR country IS NULL OR country = '') AS b
           FROM sanctions_list),
r AS (SELECT t, b, CASE WHEN t = 0 THEN 0.0 ELSE b / t END AS rate FROM c)
SELECT rate <= 0.01 AS check_pass, CAST(rate AS DOUBLE) AS metric_value,
       'sanctions_bad_rate=' || CAST(CAST(rate AS DECIMAL(24,6)) AS VARCHAR) || ', bad_cnt=' || CAST(b AS VARCHAR)
         || ', total_cnt=' || CAST(t AS VARCHAR) || ', threshold=0.01' AS details
FROM r
