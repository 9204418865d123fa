-- Values repeated in columns declared unique.
WITH events AS (SELECT DISTINCT load_event_id FROM load_event),
weekly AS (SELECT CAST(date_trunc('week', invoice_date) AS DATE) AS week_start FROM curated
           WHERE invoice_date IS NOT NULL GROUP BY 1),
tracked AS (SELECT tracking_number FROM curated WHERE tracking_number IS NOT NULL GROUP BY 1)
SELECT 'file_registry.file_id' AS target, CAST(file_id AS VARCHAR) AS value, count(*) AS occurrences
FROM file_registry WHERE file_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL SELECT 'file_registry.file_hash_sha256', file_hash_sha256, count(*)
FROM file_registry WHERE file_hash_sha256 IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL SELECT 'latest_load_state.load_event_id', load_event_id, count(*)
FROM events WHERE load_event_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL SELECT 'invoice_row.bronze_row_id', CAST(bronze_row_id AS VARCHAR), count(*)
FROM invoice_row WHERE bronze_row_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL SELECT 'curated.bronze_row_id', CAST(bronze_row_id AS VARCHAR), count(*)
FROM curated WHERE bronze_row_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL SELECT 'shipment_cost.tracking_number', tracking_number, count(*)
FROM tracked GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL SELECT 'weekly_spend.week_start', CAST(week_start AS VARCHAR), count(*)
FROM weekly GROUP BY 1, 2 HAVING count(*) > 1
