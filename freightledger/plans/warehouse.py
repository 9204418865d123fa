"""Publishing named tables in layers and the full warehouse rebuild.

A warehouse folder holds three layers as sub-folders: ``bronze`` (the raw,
append-only tables), ``silver`` (staged views and the curated lines) and
``gold`` (marts and reports). ``publish`` writes a derived table whole;
``read_layer`` reads it back. Staged tables that are cheap projections can be
published as temporary views instead of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightledger.operators import analytics, gold, silver
from freightledger.operators.loads import latest_load_state, visible_rows
from freightledger.plans import checks, ingestion
from freightledger.plans.inputs import ledger_fingerprint, mark_curated
from freightledger.session import scratch_path, stored
from freightledger.sources.tables import read_table, writable_root

LAYERS = ("bronze", "silver", "gold")


def layer_path(warehouse, layer: str, name: str) -> str:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}")
    return f"{writable_root(warehouse).rstrip('/')}/{layer}/{name}.parquet"


def publish(df: DataFrame, warehouse, layer: str, name: str, as_view: bool = False) -> DataFrame:
    """Write ``df`` as table ``name`` of ``layer`` (or register a view) and
    return the published table."""
    if as_view:
        df.createOrReplaceTempView(name)
        return df
    path = layer_path(warehouse, layer, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_layer(spark: SparkSession, warehouse, layer: str, name: str) -> DataFrame:
    return spark.read.parquet(layer_path(warehouse, layer, name))


def build_layers(spark: SparkSession, warehouse) -> DataFrame:
    """Stage, curate and publish every mart of a warehouse whose raw tables
    sit at its top level; returns ``layer, table, rows`` of what was written.

    The curated lines and the shipment costs are written once and every
    downstream table reads them back, so nothing upstream is recomputed.
    """
    registry = read_table(spark, warehouse, "file_registry")
    events = read_table(spark, warehouse, "load_event")
    rows = read_table(spark, warehouse, "invoice_row")
    visible = visible_rows(rows, events)
    published = {}

    def put(layer, name, df, as_view=False):
        published[(layer, name)] = publish(df, warehouse, layer, name, as_view)
        return published[(layer, name)]

    put("silver", "staged_file_registry", silver.staged_file_registry(registry), as_view=True)
    put("silver", "staged_load_event", latest_load_state(events), as_view=True)
    put("silver", "staged_rows", silver.staged_rows(visible), as_view=True)
    put("silver", "invoice_cells", silver.invoice_cells(visible), as_view=True)
    ledger = stored(ledger_fingerprint(events), "ledger")
    curated = put("silver", "curated_lines", silver.curate(visible))
    mark_curated(spark, warehouse, ledger)
    put("silver", "quarantine", silver.quarantine(visible))
    shipments = put("gold", "shipment_cost", gold.shipment_cost(curated))
    put("gold", "weekly_spend", gold.weekly_spend(curated))
    put("gold", "accessorial_summary", gold.accessorial_summary(curated))
    put("gold", "credit_lines", gold.credit_lines(curated))
    put("gold", "load_audit_summary", gold.load_audit_summary(curated))
    put("gold", "duplicate_charges", gold.duplicate_charges(curated))
    put("gold", "shipment_cost_outliers", gold.shipment_cost_outliers(shipments))
    put("gold", "invoice_summary", analytics.invoice_summary(curated))
    published_marts = {name: df for (layer, name), df in published.items() if layer == "gold"}
    put("gold", "quality_checks",
        checks.quality_report(registry, events, rows, curated, published_marts))

    written = [(layer, name, df.count()) for (layer, name), df in published.items()
               if layer != "silver" or name in ("curated_lines", "quarantine")]
    return spark.createDataFrame(written, "layer string, table string, rows bigint")


def build_warehouse_layers(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild over the raw tables at ``root`` (layered, never modified): ingest the drop
    folder, then stage, curate, publish the marts and reports and run all
    declared checks, in dependency order."""
    warehouse = ingestion.new_warehouse(spark, root)
    report = ingestion.ingest(spark, warehouse, read_table(spark, root, "drop_file"),
                              read_table(spark, root, "sheet_row"))
    report_path = f"{scratch_path(spark, 'ingest-report')}/report.parquet"
    report.write.parquet(report_path)
    return build_layers(spark, warehouse)
