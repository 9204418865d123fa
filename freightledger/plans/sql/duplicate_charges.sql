-- Shipment charges repeated on all seven keys, NULL equal to NULL.
SELECT invoice_number, account_number, tracking_number, transaction_date,
  charge_description_code, charge_description, net_amount,
  count(*) AS dup_count,
  sum(net_amount) AS dup_total_amount
FROM curated
WHERE tracking_number IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
ORDER BY dup_total_amount DESC NULLS FIRST, dup_count DESC
