-- Share of accessorial surcharges in each week's charges.
WITH weekly AS (
  SELECT CAST(date_trunc('week', invoice_date) AS DATE) AS week_start,
    sum(CASE WHEN charge_type = 'ACCESSORIAL' THEN coalesce(net_amount, 0) ELSE 0 END) AS accessorial_amount,
    sum(CASE WHEN NOT is_credit THEN net_amount ELSE 0 END) AS total_charges,
    sum(net_amount) AS total_net_amount
  FROM curated WHERE invoice_date IS NOT NULL GROUP BY 1
)
SELECT week_start, accessorial_amount, total_charges, total_net_amount,
  CASE WHEN total_charges = 0 THEN NULL
       ELSE CAST(accessorial_amount AS DOUBLE) / CAST(total_charges AS DOUBLE) END AS accessorial_share
FROM weekly
ORDER BY week_start DESC
