-- Per registered file: attempts by outcome and the file's current status.
WITH events AS (SELECT DISTINCT * FROM load_event), latest AS (
  SELECT *, row_number() OVER (
    PARTITION BY load_event_id
    ORDER BY recorded_at DESC, CASE WHEN status IN ('SUCCESS', 'FAILED') THEN 1 ELSE 0 END DESC,
             finished_at DESC NULLS LAST, status DESC, rows_inserted DESC) AS rn
  FROM events
), attempts AS (
  SELECT file_id, count(*) AS attempts,
    count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
    count(*) FILTER (WHERE status = 'FAILED') AS failed,
    count(*) FILTER (WHERE status = 'STARTED') AS unfinished,
    min(started_at) AS first_started_at, max(started_at) AS last_started_at
  FROM latest WHERE rn = 1 GROUP BY file_id
)
SELECT r.file_id, r.original_filename,
  coalesce(a.attempts, 0) AS attempts, coalesce(a.succeeded, 0) AS succeeded,
  coalesce(a.failed, 0) AS failed, coalesce(a.unfinished, 0) AS unfinished,
  a.first_started_at, a.last_started_at,
  CASE WHEN a.succeeded > 0 THEN 'LOADED' WHEN a.attempts IS NULL THEN 'NEVER_ATTEMPTED'
       ELSE 'PENDING' END AS current_status
FROM file_registry r LEFT JOIN attempts a USING (file_id)
