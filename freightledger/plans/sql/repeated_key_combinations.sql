-- Key tuples declared unique that occur more than once; NULLs group together.
WITH audit AS (SELECT load_event_id, file_id FROM curated GROUP BY 1, 2)
SELECT 'load_audit_summary' AS target,
  coalesce(CAST(load_event_id AS VARCHAR), '') || '|' || coalesce(CAST(file_id AS VARCHAR), '') AS key_values,
  count(*) AS occurrences
FROM audit GROUP BY load_event_id, file_id HAVING count(*) > 1
UNION ALL
SELECT 'invoice_row',
  coalesce(CAST(load_event_id AS VARCHAR), '') || '|' || coalesce(CAST(row_number AS VARCHAR), ''),
  count(*)
FROM invoice_row GROUP BY load_event_id, row_number HAVING count(*) > 1
