-- Weekly lines, shipments and amount per accessorial code.
SELECT CAST(date_trunc('week', invoice_date) AS DATE) AS week_start, charge_description_code,
  count(*) AS lines, count(DISTINCT tracking_number) AS shipments, sum(net_amount) AS total_amount
FROM curated
WHERE invoice_date IS NOT NULL AND charge_type = 'ACCESSORIAL'
GROUP BY 1, 2
