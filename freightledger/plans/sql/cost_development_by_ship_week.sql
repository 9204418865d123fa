-- Cost of each shipping week by the number of weeks until it was billed.
WITH billed AS (
  SELECT date_trunc('week', shipment_date)::DATE AS ship_week,
    ((date_trunc('week', invoice_date)::DATE - date_trunc('week', shipment_date)::DATE) // 7)::INTEGER
      AS weeks_after,
    count(*) AS lines, coalesce(sum(net_amount), 0) AS new_amount
  FROM curated WHERE shipment_date IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1, 2
)
SELECT *, sum(new_amount) OVER (PARTITION BY ship_week ORDER BY weeks_after) AS cost_to_date,
  (sum(new_amount) OVER (PARTITION BY ship_week ORDER BY weeks_after))::DOUBLE
    / nullif(sum(new_amount) OVER (PARTITION BY ship_week), 0)::DOUBLE AS share_of_total
FROM billed
