-- Fill rate and distinct values per raw column position of visible rows.
WITH visible AS (
  SELECT * FROM invoice_row
  WHERE load_event_id IN (SELECT load_event_id FROM load_event WHERE status = 'SUCCESS')
), cells AS (
  SELECT CAST(generate_subscripts(raw_values, 1) AS INTEGER) AS col_index,
    NULLIF(TRIM(unnest(raw_values), ' '), '') AS cell_value
  FROM visible
)
SELECT col_index, count(*) AS rows, count(cell_value) AS filled,
  count(DISTINCT cell_value) AS distinct_values,
  CAST(count(cell_value) AS DOUBLE) / count(*) AS fill_share
FROM cells
GROUP BY col_index
ORDER BY col_index
