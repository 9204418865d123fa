-- Weekly spend by Monday invoice week, newest first.
SELECT CAST(date_trunc('week', invoice_date) AS DATE) AS week_start,
  count(*) AS invoice_line_rows,
  count(DISTINCT tracking_number) AS shipment_count,
  sum(net_amount) AS total_net_amount,
  sum(CASE WHEN is_credit THEN net_amount ELSE 0 END) AS total_credits,
  sum(CASE WHEN NOT is_credit THEN net_amount ELSE 0 END) AS total_charges,
  sum(CASE WHEN charge_type = 'BASE' THEN coalesce(net_amount, 0) ELSE 0 END) AS base_amount,
  sum(CASE WHEN charge_type = 'FUEL' THEN coalesce(net_amount, 0) ELSE 0 END) AS fuel_amount,
  sum(CASE WHEN charge_type = 'ACCESSORIAL' THEN coalesce(net_amount, 0) ELSE 0 END) AS accessorial_amount,
  sum(CASE WHEN charge_type = 'ADJUSTMENT' THEN coalesce(net_amount, 0) ELSE 0 END) AS adjustment_amount,
  sum(CASE WHEN charge_type = 'RETURN' THEN coalesce(net_amount, 0) ELSE 0 END) AS return_amount,
  sum(CASE WHEN charge_type = 'OTHER' THEN coalesce(net_amount, 0) ELSE 0 END) AS other_amount
FROM curated
WHERE invoice_date IS NOT NULL
GROUP BY 1
ORDER BY week_start DESC
