-- Candidate hashes that still need loading.
WITH candidates AS (
  SELECT file_path, sha256(content) AS file_hash FROM drop_file
  WHERE regexp_replace(file_path, '/[^/]*$', '') = '/mnt/landing/carrier_invoices'
    AND file_name LIKE '%.xlsx' AND NOT starts_with(file_name, '~$')
), reps AS (SELECT file_hash, min(file_path) AS file_path FROM candidates GROUP BY 1),
known AS (SELECT file_hash_sha256 AS file_hash, min(file_id) AS file_id FROM file_registry GROUP BY 1),
attempts AS (SELECT file_id, count(DISTINCT load_event_id) AS attempts FROM load_event GROUP BY 1)
SELECT r.file_hash, r.file_path, k.file_id, coalesce(a.attempts, 0) AS attempts
FROM reps r LEFT JOIN known k USING (file_hash) LEFT JOIN attempts a ON a.file_id = k.file_id
WHERE k.file_id IS NULL
   OR k.file_id NOT IN (SELECT file_id FROM load_event WHERE status = 'SUCCESS' AND file_id IS NOT NULL)
