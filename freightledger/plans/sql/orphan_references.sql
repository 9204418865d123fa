-- Raw-layer references without a parent row.
SELECT 'invoice_row.file_id' AS relation, file_id AS value, count(*) AS child_rows
FROM invoice_row WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM file_registry WHERE file_id IS NOT NULL)
GROUP BY 1, 2
UNION ALL
SELECT 'invoice_row.load_event_id', load_event_id, count(*)
FROM invoice_row WHERE load_event_id IS NOT NULL AND load_event_id NOT IN (SELECT load_event_id FROM load_event WHERE load_event_id IS NOT NULL)
GROUP BY 1, 2
UNION ALL
SELECT 'load_event.file_id', file_id, count(*)
FROM load_event WHERE file_id IS NOT NULL AND file_id NOT IN (SELECT file_id FROM file_registry WHERE file_id IS NOT NULL)
GROUP BY 1, 2
