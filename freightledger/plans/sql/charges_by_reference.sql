-- Lines carrying the reference PO-000123 in any reference field.
SELECT bronze_row_id, matched_field, tracking_number, invoice_number, invoice_date,
  charge_description, net_amount
FROM (
  SELECT *, 'shipment_reference_number_1' AS matched_field FROM curated WHERE shipment_reference_number_1 = 'PO-000123'
  UNION ALL SELECT *, 'shipment_reference_number_2' FROM curated WHERE shipment_reference_number_2 = 'PO-000123'
  UNION ALL SELECT *, 'package_reference_number_1' FROM curated WHERE package_reference_number_1 = 'PO-000123'
  UNION ALL SELECT *, 'package_reference_number_2' FROM curated WHERE package_reference_number_2 = 'PO-000123'
  UNION ALL SELECT *, 'customer_reference_number' FROM curated WHERE customer_reference_number = 'PO-000123'
)
