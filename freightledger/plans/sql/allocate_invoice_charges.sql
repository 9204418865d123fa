-- Full cost of each shipment with its part of the invoice's own charges.
WITH line AS (SELECT * FROM curated WHERE net_amount IS NOT NULL),
invoice AS (
  SELECT invoice_number, account_number,
    coalesce(sum(net_amount) FILTER (WHERE tracking_number IS NULL), 0) AS overhead,
    coalesce(sum(net_amount) FILTER (WHERE tracking_number IS NOT NULL AND NOT is_credit), 0) AS charges,
    count(*) FILTER (WHERE tracking_number IS NULL) AS whole_lines
  FROM line GROUP BY ALL
),
part AS (
  SELECT l.invoice_number, l.account_number, l.tracking_number, sum(l.net_amount) AS direct_amount,
    CASE WHEN any_value(i.charges) = 0 THEN 0.0::DOUBLE
      ELSE any_value(i.overhead)::DOUBLE
        * coalesce(sum(l.net_amount) FILTER (WHERE NOT l.is_credit), 0)::DOUBLE
        / any_value(i.charges)::DOUBLE END AS allocated_amount
  FROM line l JOIN invoice i ON l.invoice_number IS NOT DISTINCT FROM i.invoice_number
    AND l.account_number IS NOT DISTINCT FROM i.account_number
  WHERE l.tracking_number IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL
  SELECT invoice_number, account_number, NULL, 0, overhead::DOUBLE
  FROM invoice WHERE charges = 0 AND whole_lines > 0
)
SELECT *, direct_amount::DOUBLE + allocated_amount AS full_cost FROM part
