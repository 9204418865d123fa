-- Invoices whose stated amount differs from the sum of their lines.
WITH inv AS (
  SELECT invoice_number, account_number, max(invoice_amount) AS stated_invoice_amount,
    sum(net_amount) AS total_net_amount, count(DISTINCT invoice_amount) AS distinct_stated
  FROM curated GROUP BY 1, 2
)
SELECT invoice_number, account_number, stated_invoice_amount, total_net_amount,
  stated_invoice_amount - total_net_amount AS difference, distinct_stated
FROM inv
WHERE stated_invoice_amount IS NULL OR total_net_amount IS NULL
   OR stated_invoice_amount <> total_net_amount
