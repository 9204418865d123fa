-- Shipments and cost per account and rating zone.
WITH shipment AS (
  SELECT account_number, tracking_number,
    arg_min(zone, bronze_row_id) FILTER (WHERE charge_type = 'BASE' AND zone IS NOT NULL) AS zone,
    sum(net_amount) AS net_amount
  FROM curated WHERE tracking_number IS NOT NULL GROUP BY ALL
)
SELECT account_number, zone, count(*) AS shipments,
  count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY account_number) AS shipment_share,
  sum(net_amount) AS total_net_amount
FROM shipment GROUP BY account_number, zone
