-- Each shipment's cost split by charge type.
SELECT tracking_number,
  sum(CASE WHEN charge_type = 'BASE' THEN coalesce(net_amount, 0) ELSE 0 END) AS base_amount,
  sum(CASE WHEN charge_type = 'FUEL' THEN coalesce(net_amount, 0) ELSE 0 END) AS fuel_amount,
  sum(CASE WHEN charge_type = 'ACCESSORIAL' THEN coalesce(net_amount, 0) ELSE 0 END) AS accessorial_amount,
  sum(CASE WHEN charge_type = 'ADJUSTMENT' THEN coalesce(net_amount, 0) ELSE 0 END) AS adjustment_amount,
  sum(CASE WHEN charge_type = 'RETURN' THEN coalesce(net_amount, 0) ELSE 0 END) AS return_amount,
  sum(CASE WHEN charge_type = 'OTHER' THEN coalesce(net_amount, 0) ELSE 0 END) AS other_amount,
  sum(net_amount) AS total_shipment_cost
FROM curated
WHERE tracking_number IS NOT NULL
GROUP BY tracking_number
