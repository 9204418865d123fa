-- Shipment spend by zone and charge type.
SELECT zone, charge_type, count(*) AS lines, count(DISTINCT tracking_number) AS shipments,
  sum(net_amount) AS total_net_amount, CAST(avg(net_amount) AS DOUBLE) AS avg_net_amount
FROM curated
WHERE tracking_number IS NOT NULL
GROUP BY 1, 2
