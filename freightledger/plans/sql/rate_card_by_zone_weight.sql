-- Observed base charge per service, zone, weight unit and whole-unit weight bracket.
SELECT charge_description AS service, zone, billed_weight_unit_of_measure AS weight_unit,
  CAST(ceil(billed_weight) AS INTEGER) AS weight_bracket,
  count(*) AS lines, min(net_amount) AS min_charge,
  CAST(avg(net_amount) AS DOUBLE) AS avg_charge, max(net_amount) AS max_charge
FROM curated
WHERE charge_type = 'BASE' AND net_amount > 0 AND billed_weight IS NOT NULL
GROUP BY 1, 2, 3, 4
