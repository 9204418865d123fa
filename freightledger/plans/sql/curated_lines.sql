-- Curated charge lines: visible raw rows (their load has a SUCCESS event),
-- fields picked by position, trimmed of spaces, strictly typed and classified.
WITH visible AS (
  SELECT * FROM invoice_row
  WHERE load_event_id IN (SELECT load_event_id FROM load_event WHERE status = 'SUCCESS')
), fields AS (
  SELECT bronze_row_id, file_id, load_event_id, row_number, ingested_at,
    NULLIF(TRIM(raw_values[6], ' '), '') AS invoice_number,
    NULLIF(TRIM(raw_values[3], ' '), '') AS account_number,
    NULLIF(TRIM(raw_values[21], ' '), '') AS tracking_number,
    NULLIF(TRIM(raw_values[16], ' '), '') AS shipment_reference_number_1,
    NULLIF(TRIM(raw_values[17], ' '), '') AS shipment_reference_number_2,
    NULLIF(TRIM(raw_values[22], ' '), '') AS package_reference_number_1,
    NULLIF(TRIM(raw_values[23], ' '), '') AS package_reference_number_2,
    NULLIF(TRIM(raw_values[66], ' '), '') AS customer_reference_number,
    NULLIF(TRIM(raw_values[34], ' '), '') AS zone,
    NULLIF(TRIM(raw_values[35], ' '), '') AS charge_category_code,
    NULLIF(TRIM(raw_values[36], ' '), '') AS charge_category_detail_code,
    NULLIF(TRIM(raw_values[45], ' '), '') AS charge_description_code,
    NULLIF(TRIM(raw_values[46], ' '), '') AS charge_description,
    NULLIF(TRIM(raw_values[44], ' '), '') AS charge_classification_code,
    NULLIF(TRIM(raw_values[28], ' '), '') AS entered_weight_unit_of_measure,
    NULLIF(TRIM(raw_values[30], ' '), '') AS billed_weight_unit_of_measure,
    NULLIF(TRIM(raw_values[10], ' '), '') AS invoice_currency_code,
    NULLIF(TRIM(raw_values[51], ' '), '') AS transaction_currency_code,
    NULLIF(TRIM(raw_values[5], ' '), '') AS invoice_date,
    NULLIF(TRIM(raw_values[12], ' '), '') AS transaction_date,
    NULLIF(TRIM(raw_values[117], ' '), '') AS shipment_date,
    NULLIF(TRIM(raw_values[122], ' '), '') AS delivery_date,
    NULLIF(TRIM(raw_values[19], ' '), '') AS package_quantity,
    NULLIF(TRIM(raw_values[27], ' '), '') AS entered_weight,
    NULLIF(TRIM(raw_values[29], ' '), '') AS billed_weight,
    NULLIF(TRIM(raw_values[11], ' '), '') AS invoice_amount,
    NULLIF(TRIM(raw_values[52], ' '), '') AS incentive_amount,
    NULLIF(TRIM(raw_values[53], ' '), '') AS net_amount
  FROM visible
), typed AS (
  SELECT bronze_row_id, file_id, load_event_id, row_number, ingested_at,
    invoice_number,
    account_number,
    tracking_number,
    shipment_reference_number_1,
    shipment_reference_number_2,
    package_reference_number_1,
    package_reference_number_2,
    customer_reference_number,
    zone,
    charge_category_code,
    charge_category_detail_code,
    charge_description_code,
    charge_description,
    charge_classification_code,
    entered_weight_unit_of_measure,
    billed_weight_unit_of_measure,
    invoice_currency_code,
    transaction_currency_code,
    CASE
      WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(invoice_date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS DATE)
      WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(invoice_date, '%m/%d/%Y') AS DATE)
      WHEN regexp_full_match(invoice_date, '[0-9]{8}') THEN CAST(try_strptime(invoice_date, '%Y%m%d') AS DATE)
    END AS invoice_date,
    CASE
      WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(transaction_date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') AS DATE)
      WHEN regexp_full_match(transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(transaction_date, '%m/%d/%Y') AS DATE)
      WHEN regexp_full_match(transaction_date, '[0-9]{8}') THEN CAST(try_strptime(transaction_date, '%Y%m%d') AS DATE)
    END AS transaction_date,
    CASE
      WHEN regexp_full_match(shipment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(shipment_date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(shipment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(shipment_date, '%Y-%m-%d %H:%M:%S') AS DATE)
      WHEN regexp_full_match(shipment_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(shipment_date, '%m/%d/%Y') AS DATE)
      WHEN regexp_full_match(shipment_date, '[0-9]{8}') THEN CAST(try_strptime(shipment_date, '%Y%m%d') AS DATE)
    END AS shipment_date,
    CASE
      WHEN regexp_full_match(delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(delivery_date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(delivery_date, '%Y-%m-%d %H:%M:%S') AS DATE)
      WHEN regexp_full_match(delivery_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(delivery_date, '%m/%d/%Y') AS DATE)
      WHEN regexp_full_match(delivery_date, '[0-9]{8}') THEN CAST(try_strptime(delivery_date, '%Y%m%d') AS DATE)
    END AS delivery_date,
    CASE WHEN regexp_full_match(package_quantity, '[+-]?[0-9]+') THEN TRY_CAST(package_quantity AS INTEGER) END AS package_quantity,
    CASE WHEN regexp_full_match(entered_weight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(entered_weight AS DECIMAL(18,6)) END AS entered_weight,
    CASE WHEN regexp_full_match(billed_weight, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(billed_weight AS DECIMAL(18,6)) END AS billed_weight,
    CASE WHEN regexp_full_match(invoice_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(invoice_amount AS DECIMAL(18,6)) END AS invoice_amount,
    CASE WHEN regexp_full_match(incentive_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(incentive_amount AS DECIMAL(18,6)) END AS incentive_amount,
    CASE WHEN regexp_full_match(net_amount, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(net_amount AS DECIMAL(18,6)) END AS net_amount
  FROM fields
)
SELECT bronze_row_id, file_id, load_event_id, row_number, ingested_at,
  invoice_number, account_number, tracking_number,
  CASE WHEN tracking_number IS NULL THEN 'non_shipment_line' ELSE 'shipment_line' END AS line_type,
  shipment_reference_number_1, shipment_reference_number_2,
  package_reference_number_1, package_reference_number_2, customer_reference_number,
  invoice_date, transaction_date, shipment_date, delivery_date,
  zone, charge_category_code, charge_category_detail_code,
  charge_description_code, charge_description, charge_classification_code,
  package_quantity, entered_weight, entered_weight_unit_of_measure,
  billed_weight, billed_weight_unit_of_measure,
  invoice_currency_code, transaction_currency_code,
  invoice_amount, incentive_amount, net_amount,
  net_amount < 0 AS is_credit,
  CASE
    WHEN charge_category_code = 'SHP' AND charge_category_detail_code IN ('MAN', 'WWS')
         AND charge_description_code IN ('1', '2', '3', '12') THEN 'BASE'
    WHEN charge_description_code = 'FSC' THEN 'FUEL'
    WHEN charge_description_code IN ('RES', 'HRS', 'RDR', 'RDC', 'LDR', 'LDC', 'DSR', 'SUI', 'CSG', 'CAR', 'PFC', 'PFR') THEN 'ACCESSORIAL'
    WHEN charge_category_code = 'ADJ' THEN 'ADJUSTMENT'
    WHEN charge_category_code = 'RTN' THEN 'RETURN'
    ELSE 'OTHER'
  END AS charge_type
FROM typed
