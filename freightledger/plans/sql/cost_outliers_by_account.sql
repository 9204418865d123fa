-- Shipments three or more standard deviations above their account's mean.
WITH costs AS (
  SELECT * FROM shipments WHERE account_number IS NOT NULL AND total_shipment_cost IS NOT NULL
), stats AS (
  SELECT account_number, avg(CAST(total_shipment_cost AS DOUBLE)) AS account_mean,
    stddev_pop(CAST(total_shipment_cost AS DOUBLE)) AS account_sd
  FROM costs GROUP BY account_number
)
SELECT c.account_number, c.tracking_number, c.total_shipment_cost, s.account_mean,
  (CAST(c.total_shipment_cost AS DOUBLE) - s.account_mean) / s.account_sd AS z_score
FROM costs c JOIN stats s USING (account_number)
WHERE s.account_sd > 0
  AND round((CAST(c.total_shipment_cost AS DOUBLE) - s.account_mean) / s.account_sd, 9) >= 3
