-- What each load contributed to the curated lines.
SELECT load_event_id, file_id,
  min(ingested_at) AS first_ingested_at,
  max(ingested_at) AS last_ingested_at,
  count(*) AS invoice_line_rows,
  count(*) FILTER (WHERE line_type = 'shipment_line') AS shipment_lines,
  count(*) FILTER (WHERE line_type = 'non_shipment_line') AS non_shipment_lines,
  count(*) FILTER (WHERE is_credit) AS credit_lines,
  min(invoice_date) AS min_invoice_date,
  max(invoice_date) AS max_invoice_date,
  sum(net_amount) AS total_net_amount,
  sum(CASE WHEN is_credit THEN net_amount ELSE 0 END) AS total_credits,
  sum(CASE WHEN NOT is_credit THEN net_amount ELSE 0 END) AS total_charges
FROM curated
GROUP BY load_event_id, file_id
ORDER BY last_ingested_at DESC NULLS FIRST
