-- Per shipment: ship and delivery dates, invoices it appeared on, days in transit.
SELECT tracking_number, min(shipment_date) AS shipment_date, max(delivery_date) AS delivery_date,
  count(DISTINCT invoice_number) AS invoices, min(invoice_date) AS first_invoice_date,
  max(invoice_date) AS last_invoice_date, count(*) AS lines,
  CAST(max(delivery_date) - min(shipment_date) AS INTEGER) AS transit_days
FROM curated
WHERE tracking_number IS NOT NULL
GROUP BY tracking_number
