-- Violations of the raw layer's declared constraints, counted per table and constraint.
WITH events AS (SELECT DISTINCT * FROM load_event), attempts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY load_event_id
      ORDER BY recorded_at DESC, CASE WHEN status IN ('SUCCESS', 'FAILED') THEN 1 ELSE 0 END DESC,
               finished_at DESC NULLS LAST, status DESC, rows_inserted DESC) AS rn
    FROM events) WHERE rn = 1
), checks AS (
  SELECT 'file_registry' AS target, 'not_null(file_id)' AS "constraint", count(*) FILTER (WHERE file_id IS NULL) AS failures FROM file_registry
  UNION ALL SELECT 'file_registry', 'not_null(original_filename)', count(*) FILTER (WHERE original_filename IS NULL) FROM file_registry
  UNION ALL SELECT 'file_registry', 'not_null(file_hash_sha256)', count(*) FILTER (WHERE file_hash_sha256 IS NULL) FROM file_registry
  UNION ALL SELECT 'file_registry', 'not_null(file_size_bytes)', count(*) FILTER (WHERE file_size_bytes IS NULL) FROM file_registry
  UNION ALL SELECT 'file_registry', 'not_null(first_seen_at)', count(*) FILTER (WHERE first_seen_at IS NULL) FROM file_registry
  UNION ALL SELECT 'file_registry', 'non_negative(file_size_bytes)', count(*) FILTER (WHERE file_size_bytes < 0) FROM file_registry
  UNION ALL SELECT 'file_registry', 'unique(file_id)', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM file_registry WHERE file_id IS NOT NULL GROUP BY file_id HAVING count(*) > 1)
  UNION ALL SELECT 'file_registry', 'unique(file_hash_sha256)', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM file_registry WHERE file_hash_sha256 IS NOT NULL GROUP BY file_hash_sha256 HAVING count(*) > 1)
  UNION ALL SELECT 'load_event', 'not_null(load_event_id)', count(*) FILTER (WHERE load_event_id IS NULL) FROM attempts
  UNION ALL SELECT 'load_event', 'not_null(file_id)', count(*) FILTER (WHERE file_id IS NULL) FROM attempts
  UNION ALL SELECT 'load_event', 'not_null(started_at)', count(*) FILTER (WHERE started_at IS NULL) FROM attempts
  UNION ALL SELECT 'load_event', 'not_null(status)', count(*) FILTER (WHERE status IS NULL) FROM attempts
  UNION ALL SELECT 'load_event', 'not_null(rows_read)', count(*) FILTER (WHERE rows_read IS NULL) FROM attempts
  UNION ALL SELECT 'load_event', 'not_null(rows_inserted)', count(*) FILTER (WHERE rows_inserted IS NULL) FROM attempts
  UNION ALL SELECT 'load_event', 'accepted(status)', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('STARTED', 'SUCCESS', 'FAILED')) FROM attempts
  UNION ALL SELECT 'load_event', 'non_negative(rows_read)', count(*) FILTER (WHERE rows_read < 0) FROM attempts
  UNION ALL SELECT 'load_event', 'non_negative(rows_inserted)', count(*) FILTER (WHERE rows_inserted < 0) FROM attempts
  UNION ALL SELECT 'load_event', 'unique(load_event_id)', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM attempts WHERE load_event_id IS NOT NULL GROUP BY load_event_id HAVING count(*) > 1)
  UNION ALL SELECT 'load_event', 'references(file_id)', count(*) FROM attempts WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM file_registry WHERE file_id IS NOT NULL)
  UNION ALL SELECT 'invoice_row', 'not_null(bronze_row_id)', count(*) FILTER (WHERE bronze_row_id IS NULL) FROM invoice_row
  UNION ALL SELECT 'invoice_row', 'not_null(file_id)', count(*) FILTER (WHERE file_id IS NULL) FROM invoice_row
  UNION ALL SELECT 'invoice_row', 'not_null(load_event_id)', count(*) FILTER (WHERE load_event_id IS NULL) FROM invoice_row
  UNION ALL SELECT 'invoice_row', 'not_null(row_number)', count(*) FILTER (WHERE row_number IS NULL) FROM invoice_row
  UNION ALL SELECT 'invoice_row', 'not_null(raw_values)', count(*) FILTER (WHERE raw_values IS NULL) FROM invoice_row
  UNION ALL SELECT 'invoice_row', 'not_null(ingested_at)', count(*) FILTER (WHERE ingested_at IS NULL) FROM invoice_row
  UNION ALL SELECT 'invoice_row', 'positive(row_number)', count(*) FILTER (WHERE row_number <= 0) FROM invoice_row
  UNION ALL SELECT 'invoice_row', 'unique(bronze_row_id)', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM invoice_row WHERE bronze_row_id IS NOT NULL GROUP BY bronze_row_id HAVING count(*) > 1)
  UNION ALL SELECT 'invoice_row', 'unique(load_event_id,row_number)', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM invoice_row WHERE load_event_id IS NOT NULL AND row_number IS NOT NULL GROUP BY load_event_id, row_number HAVING count(*) > 1)
  UNION ALL SELECT 'invoice_row', 'references(file_id)', count(*) FROM invoice_row WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM file_registry WHERE file_id IS NOT NULL)
  UNION ALL SELECT 'invoice_row', 'references(load_event_id)', count(*) FROM invoice_row WHERE load_event_id IS NOT NULL AND load_event_id NOT IN (SELECT load_event_id FROM attempts WHERE load_event_id IS NOT NULL)
)
SELECT target, "constraint", CAST(failures AS BIGINT) AS failures FROM checks WHERE failures > 0
