-- Weekly spend per account, NULL account its own group.
SELECT account_number, CAST(date_trunc('week', invoice_date) AS DATE) AS week_start,
  count(*) AS lines,
  count(DISTINCT tracking_number) AS shipments,
  sum(net_amount) AS total_net_amount,
  sum(CASE WHEN is_credit THEN net_amount ELSE 0 END) AS total_credits,
  sum(CASE WHEN NOT is_credit THEN net_amount ELSE 0 END) AS total_charges
FROM curated
WHERE invoice_date IS NOT NULL
GROUP BY 1, 2
