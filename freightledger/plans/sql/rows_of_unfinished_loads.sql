-- Raw rows of attempts without a SUCCESS event, with the attempt's latest status.
WITH events AS (SELECT DISTINCT * FROM load_event), latest AS (
  SELECT load_event_id, status, row_number() OVER (
    PARTITION BY load_event_id
    ORDER BY recorded_at DESC, CASE WHEN status IN ('SUCCESS', 'FAILED') THEN 1 ELSE 0 END DESC,
             finished_at DESC NULLS LAST, status DESC, rows_inserted DESC) AS rn
  FROM events
), counts AS (
  SELECT load_event_id, min(file_id) AS file_id, count(*) AS row_count
  FROM invoice_row
  WHERE load_event_id NOT IN (SELECT load_event_id FROM load_event WHERE status = 'SUCCESS')
  GROUP BY load_event_id
)
SELECT c.load_event_id, c.file_id, l.status AS latest_status, c.row_count
FROM counts c LEFT JOIN latest l ON l.load_event_id = c.load_event_id AND l.rn = 1
