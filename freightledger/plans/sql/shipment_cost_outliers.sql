-- Shipments three or more population standard deviations above the mean cost.
WITH stats AS (
  SELECT avg(CAST(total_shipment_cost AS DOUBLE)) AS mean_cost,
    stddev_pop(CAST(total_shipment_cost AS DOUBLE)) AS sd_cost,
    count(*) AS n_costs
  FROM shipments WHERE total_shipment_cost IS NOT NULL
), scored AS (
  SELECT s.*, (CAST(s.total_shipment_cost AS DOUBLE) - mean_cost) / sd_cost AS z_score
  FROM shipments s CROSS JOIN stats
  WHERE s.total_shipment_cost IS NOT NULL AND sd_cost > 0 AND n_costs >= 10
)
SELECT * FROM scored
WHERE round(z_score, 9) >= 3
ORDER BY z_score DESC, total_shipment_cost DESC
