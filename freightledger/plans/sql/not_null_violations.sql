-- Curated lines missing a mandatory value.
SELECT c.name AS "column", bronze_row_id FROM curated,
  (VALUES ('bronze_row_id'), ('invoice_number'), ('account_number'), ('net_amount'), ('line_type')) AS c(name)
WHERE (c.name = 'bronze_row_id' AND bronze_row_id IS NULL)
   OR (c.name = 'invoice_number' AND invoice_number IS NULL)
   OR (c.name = 'account_number' AND account_number IS NULL)
   OR (c.name = 'net_amount' AND net_amount IS NULL)
   OR (c.name = 'line_type' AND line_type IS NULL)
