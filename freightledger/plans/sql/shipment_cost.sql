-- Per tracking number: three independent minimums, cost, credits, charges, lines.
SELECT tracking_number,
  min(invoice_date) AS invoice_date,
  min(invoice_number) AS invoice_number,
  min(account_number) AS account_number,
  sum(net_amount) AS total_shipment_cost,
  sum(CASE WHEN is_credit THEN net_amount ELSE 0 END) AS total_credits,
  sum(CASE WHEN NOT is_credit THEN net_amount ELSE 0 END) AS total_charges,
  count(*) AS line_count
FROM curated
WHERE tracking_number IS NOT NULL
GROUP BY tracking_number
