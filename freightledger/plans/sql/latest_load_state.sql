-- Current state per load attempt: latest recorded event, final events winning ties.
WITH events AS (SELECT DISTINCT * FROM load_event), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY load_event_id
    ORDER BY recorded_at DESC, CASE WHEN status IN ('SUCCESS', 'FAILED') THEN 1 ELSE 0 END DESC,
             finished_at DESC NULLS LAST, status DESC, rows_inserted DESC) AS rn
  FROM events
)
SELECT load_event_id, file_id, started_at, finished_at, status, rows_read, rows_inserted,
  substr(error_message, 1, 5000) AS error_message, loader_version
FROM ranked WHERE rn = 1
