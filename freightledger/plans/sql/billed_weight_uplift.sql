-- Billed weight above entered weight on base lines, per account.
SELECT account_number,
  count(*) AS base_lines,
  count(*) FILTER (WHERE billed_weight > entered_weight) AS uplifted_lines,
  CAST(sum(CASE WHEN billed_weight > entered_weight THEN billed_weight - entered_weight ELSE 0 END) AS DECIMAL(28,6)) AS uplift_weight,
  max(CASE WHEN entered_weight > 0 THEN CAST(billed_weight AS DOUBLE) / CAST(entered_weight AS DOUBLE) END) AS max_uplift_ratio
FROM curated
WHERE charge_type = 'BASE' AND entered_weight IS NOT NULL AND billed_weight IS NOT NULL
  AND entered_weight_unit_of_measure = billed_weight_unit_of_measure
GROUP BY account_number
