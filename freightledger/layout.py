"""The invoice layout: widths, lineage columns and the positions the curated
table reads.

Raw invoice rows are positional: each row is an array of 244 cell strings in
the carrier's fixed export order. Positions here are 0-based. The full set of
244 field names is bound from the export's header record
(``operators.silver.apply_header``); the curated table only needs the 28
positions below.
"""

from __future__ import annotations

# Number of cells in one raw invoice row.
LAYOUT_WIDTH = 244

# Default folder that weekly workbook exports are dropped into.
DEFAULT_LANDING_DIR = "/mnt/landing/carrier_invoices/"

# Columns every raw row carries next to its cells.
LINEAGE_COLUMNS = ("bronze_row_id", "file_id", "load_event_id", "row_number", "ingested_at")

# Text fields of the curated table: name -> 0-based position in raw_values.
TEXT_FIELDS = {
    "invoice_number": 5,
    "account_number": 2,
    "tracking_number": 20,
    "shipment_reference_number_1": 15,
    "shipment_reference_number_2": 16,
    "package_reference_number_1": 21,
    "package_reference_number_2": 22,
    "customer_reference_number": 65,
    "zone": 33,
    "charge_category_code": 34,
    "charge_category_detail_code": 35,
    "charge_description_code": 44,
    "charge_description": 45,
    "charge_classification_code": 43,
    "entered_weight_unit_of_measure": 27,
    "billed_weight_unit_of_measure": 29,
    "invoice_currency_code": 9,
    "transaction_currency_code": 50,
}

# Date fields (name -> position). delivery_date is the export's
# shipment_delivery_date.
DATE_FIELDS = {
    "invoice_date": 4,
    "transaction_date": 11,
    "shipment_date": 116,
    "delivery_date": 121,
}

# Integer fields.
INT_FIELDS = {"package_quantity": 18}

# Exact decimal fields, typed as decimal(18, 6).
DECIMAL_FIELDS = {
    "entered_weight": 26,
    "billed_weight": 28,
    "invoice_amount": 10,
    "incentive_amount": 51,
    "net_amount": 52,
}

# Position of the lead shipment number, used to link multi-package shipments.
LEAD_SHIPMENT_POSITION = 13

# Column order of the curated table.
CURATED_COLUMNS = (
    "bronze_row_id", "file_id", "load_event_id", "row_number", "ingested_at",
    "invoice_number", "account_number", "tracking_number", "line_type",
    "shipment_reference_number_1", "shipment_reference_number_2",
    "package_reference_number_1", "package_reference_number_2", "customer_reference_number",
    "invoice_date", "transaction_date", "shipment_date", "delivery_date",
    "zone", "charge_category_code", "charge_category_detail_code",
    "charge_description_code", "charge_description", "charge_classification_code",
    "package_quantity", "entered_weight", "entered_weight_unit_of_measure",
    "billed_weight", "billed_weight_unit_of_measure",
    "invoice_currency_code", "transaction_currency_code",
    "invoice_amount", "incentive_amount", "net_amount",
    "is_credit", "charge_type",
)

# Fields that reference a customer's own order or shipment identifiers.
REFERENCE_FIELDS = (
    "shipment_reference_number_1",
    "shipment_reference_number_2",
    "package_reference_number_1",
    "package_reference_number_2",
    "customer_reference_number",
)
