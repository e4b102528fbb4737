-- Per UTC date and trimmed upper-case currency: wires, wires of 10000 or more, their total, the largest.
WITH w AS (
  SELECT CAST(timezone('UTC', transaction_ts) AS DATE) AS dt,
    NULLIF(upper(trim(currency)), '') AS currency, amount
  FROM txns WHERE channel = 'wire' AND transaction_ts IS NOT NULL
)
SELECT dt, currency, COUNT(*) AS wire_cnt,
  COUNT(*) FILTER (WHERE amount >= 10000) AS large_wire_cnt,
  SUM(amount) FILTER (WHERE amount >= 10000) AS large_wire_amount,
  MAX(amount) AS max_wire_amount
FROM w GROUP BY dt, currency
