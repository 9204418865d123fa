-- Each credit with the latest earlier charge on the same shipment and code.
WITH lines AS (
  SELECT * FROM curated WHERE tracking_number IS NOT NULL AND invoice_date IS NOT NULL
), credits AS (
  SELECT * FROM lines WHERE is_credit
), charges AS (
  SELECT * FROM lines WHERE NOT is_credit AND charge_description_code IS NOT NULL
), ranked AS (
  SELECT c.bronze_row_id AS credit_row_id, g.bronze_row_id AS charge_row_id, g.net_amount AS charge_amount,
    row_number() OVER (PARTITION BY c.bronze_row_id ORDER BY g.invoice_date DESC, g.bronze_row_id DESC) AS rn
  FROM credits c JOIN charges g
    ON g.tracking_number = c.tracking_number
   AND g.charge_description_code = c.charge_description_code
   AND g.invoice_date <= c.invoice_date
)
SELECT c.bronze_row_id AS credit_row_id, c.tracking_number, c.charge_description_code,
  c.net_amount AS credit_amount, r.charge_row_id, r.charge_amount,
  r.charge_amount + c.net_amount AS net_after_credit
FROM credits c LEFT JOIN ranked r ON r.credit_row_id = c.bronze_row_id AND r.rn = 1
