-- Accessorial surcharges on shipment lines per code and description.
SELECT charge_description_code, charge_description,
  count(*) AS occurrence_count,
  sum(net_amount) AS total_amount,
  CAST(avg(net_amount) AS DOUBLE) AS avg_amount
FROM curated
WHERE tracking_number IS NOT NULL AND charge_type = 'ACCESSORIAL'
GROUP BY 1, 2
ORDER BY total_amount DESC NULLS FIRST
