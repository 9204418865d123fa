-- SHA-256 and byte size of every dropped file.
SELECT file_path, sha256(content) AS file_hash, CAST(octet_length(content) AS BIGINT) AS size_bytes
FROM drop_file
