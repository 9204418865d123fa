-- Field values of visible raw rows that cannot be typed.
WITH visible AS (
  SELECT * FROM invoice_row
  WHERE load_event_id IN (SELECT load_event_id FROM load_event WHERE status = 'SUCCESS')
), fields AS (
  SELECT bronze_row_id, f.field, NULLIF(TRIM(raw_values[f.pos + 1], ' '), '') AS raw_value, f.kind
  FROM visible, (VALUES ('invoice_date', 4, 'date'), ('transaction_date', 11, 'date'),
                        ('shipment_date', 116, 'date'), ('delivery_date', 121, 'date'),
                        ('package_quantity', 18, 'int'), ('entered_weight', 26, 'decimal'),
                        ('billed_weight', 28, 'decimal'), ('invoice_amount', 10, 'decimal'),
                        ('incentive_amount', 51, 'decimal'), ('net_amount', 52, 'decimal'))
       AS f(field, pos, kind)
)
SELECT bronze_row_id, field, raw_value FROM fields
WHERE raw_value IS NOT NULL AND CASE kind
  WHEN 'date' THEN CASE
      WHEN regexp_full_match(raw_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(raw_value, '%Y-%m-%d')
      WHEN regexp_full_match(raw_value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(raw_value, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(raw_value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(raw_value, '%m/%d/%Y')
      WHEN regexp_full_match(raw_value, '[0-9]{8}') THEN try_strptime(raw_value, '%Y%m%d')
    END IS NULL
  WHEN 'int' THEN NOT regexp_full_match(raw_value, '[+-]?[0-9]+') OR TRY_CAST(raw_value AS INTEGER) IS NULL
  ELSE NOT regexp_full_match(raw_value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
       OR TRY_CAST(raw_value AS DECIMAL(18,6)) IS NULL
END
