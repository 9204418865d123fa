-- Per successful load: invoice date range, first success and days after the latest invoice date.
WITH dates AS (
  SELECT load_event_id, file_id, count(*) AS lines,
    min(invoice_date) AS min_invoice_date, max(invoice_date) AS max_invoice_date
  FROM curated GROUP BY 1, 2
), first_success AS (
  SELECT load_event_id, min(recorded_at) AS first_success_at
  FROM load_event WHERE status = 'SUCCESS' GROUP BY 1
)
SELECT d.load_event_id, d.file_id, d.lines, d.min_invoice_date, d.max_invoice_date,
  f.first_success_at,
  CAST(CAST(f.first_success_at AS DATE) - d.max_invoice_date AS INTEGER) AS days_after_invoice
FROM dates d JOIN first_success f USING (load_event_id)
