-- Content hashes carried by several dropped files or by a dropped and a registered file.
WITH hashed AS (SELECT file_path, sha256(content) AS file_hash FROM drop_file),
per_hash AS (
  SELECT file_hash, count(*) AS drop_copies, list_sort(list(file_path)) AS file_paths
  FROM hashed GROUP BY file_hash
), names AS (
  SELECT file_hash_sha256 AS file_hash, min(original_filename) AS registered_name
  FROM file_registry GROUP BY 1
)
SELECT p.file_hash, p.drop_copies, n.registered_name, p.file_paths
FROM per_hash p LEFT JOIN names n USING (file_hash)
WHERE p.drop_copies >= 2 OR n.registered_name IS NOT NULL
