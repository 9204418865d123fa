-- Period token of each dropped file's name: the last '_' piece of the stem, 6 or 8 digits.
WITH stems AS (
  SELECT file_path, file_name,
    CASE WHEN regexp_matches(file_name, '^.+\.[^.]+$') THEN regexp_extract(file_name, '^(.+)\.[^.]+$', 1)
         ELSE file_name END AS stem
  FROM drop_file
), pieces AS (
  SELECT file_path, file_name, string_split(stem, '_')[-1] AS piece FROM stems
)
SELECT file_path, file_name,
  CASE WHEN regexp_full_match(piece, '\p{Nd}{6}|\p{Nd}{8}') THEN piece END AS billing_period
FROM pieces
