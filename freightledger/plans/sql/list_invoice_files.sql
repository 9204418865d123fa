-- Candidate workbooks directly in the landing folder, by path.
SELECT file_path, file_name, size_bytes, modified_at
FROM drop_file
WHERE regexp_replace(file_path, '/[^/]*$', '') = '/mnt/landing/carrier_invoices'
  AND file_name LIKE '%.xlsx' AND NOT starts_with(file_name, '~$')
ORDER BY file_path
