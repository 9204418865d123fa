-- Every credit line, newest first with NULL dates first.
SELECT invoice_date, transaction_date, invoice_number, account_number, tracking_number,
  charge_description, net_amount AS credit_amount
FROM curated
WHERE is_credit
ORDER BY invoice_date DESC NULLS FIRST, transaction_date DESC NULLS FIRST
