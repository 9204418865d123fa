-- Visible raw rows with their array length.
SELECT bronze_row_id, file_id, load_event_id, row_number, raw_values, ingested_at,
  CAST(len(raw_values) AS INTEGER) AS raw_values_len
FROM invoice_row
WHERE load_event_id IN (SELECT load_event_id FROM load_event WHERE status = 'SUCCESS')
