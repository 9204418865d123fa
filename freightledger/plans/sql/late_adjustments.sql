-- Adjustment lines billed after the shipment's first invoice.
WITH dated AS (
  SELECT *, min(invoice_date) OVER (PARTITION BY tracking_number) AS first_invoice_date
  FROM curated WHERE tracking_number IS NOT NULL AND invoice_date IS NOT NULL
)
SELECT bronze_row_id, tracking_number, invoice_number, invoice_date, first_invoice_date,
  CAST(invoice_date - first_invoice_date AS INTEGER) AS days_late, net_amount, charge_type
FROM dated
WHERE charge_category_code = 'ADJ' AND invoice_date > first_invoice_date
