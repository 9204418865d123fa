-- Per invoice and account: date, lines, shipments, amounts, stated amount.
SELECT invoice_number, account_number, min(invoice_date) AS invoice_date,
  count(*) AS lines, count(DISTINCT tracking_number) AS shipments,
  sum(net_amount) AS total_net_amount,
  sum(CASE WHEN is_credit THEN net_amount ELSE 0 END) AS total_credits,
  sum(CASE WHEN NOT is_credit THEN net_amount ELSE 0 END) AS total_charges,
  max(invoice_amount) AS stated_invoice_amount
FROM curated
GROUP BY 1, 2
