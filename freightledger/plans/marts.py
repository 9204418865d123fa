"""Jobs that stage, curate and publish the marts of a warehouse.

Each job takes a session and the warehouse folder holding the raw-layer
tables (``invoice_row``, ``load_event``, ``file_registry`` ...) and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightledger.functions.classify import LINE_TYPES
from freightledger.operators import gold, loads, silver
from freightledger.operators import quality as q
from freightledger.plans.ingestion import new_warehouse
from freightledger.plans.inputs import curated_lines, ledger_fingerprint, mark_curated, spread, visible
from freightledger.plans.warehouse import publish, read_layer
from freightledger.session import ensure_checkpoint_dir, stored
from freightledger.sources.tables import read_table


def latest_load_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each load attempt."""
    return loads.latest_load_state(read_table(spark, root, "load_event"))


def staged_file_registry(spark: SparkSession, root: str) -> DataFrame:
    """The file registry as the staged file table."""
    return silver.staged_file_registry(read_table(spark, root, "file_registry"))


def staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Visible raw rows with their array length."""
    return silver.staged_rows(visible(spark, root))


def invoice_cells(spark: SparkSession, root: str) -> DataFrame:
    """Visible raw rows unpivoted to one row per cell.

    The rows are spread first, as writing their cells costs far more than reading them.
    """
    return silver.invoice_cells(spread(visible(spark, root)))


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Visible raw rows with all layout fields named from the header record."""
    names = silver.layout_names(silver.header_labels(read_table(spark, root, "layout_header")))
    return silver.invoice_lines(visible(spark, root), names)


def curated_checks(curated: DataFrame) -> DataFrame:
    """The curated table's declared checks: mandatory columns, a unique
    ``bronze_row_id`` and accepted line types (``check, column, failures,
    passed``)."""
    row_checks = q.count_failures(curated, [
        *q.row_checks_not_null(["bronze_row_id", "invoice_number", "account_number",
                                "net_amount", "line_type"]),
        q.RowCheck("accepted_values", "line_type",
                   F.col("line_type").isNotNull() & ~F.col("line_type").isin(*LINE_TYPES)),
    ]).select("check", "column", "failures")
    unique = q.grouped_failures(q.unique(curated, "bronze_row_id"), "unique", "bronze_row_id")
    return row_checks.unionByName(unique).withColumn("passed", F.col("failures") == 0)


def publish_curated(spark: SparkSession, root: str):
    """Curate the visible rows of ``root`` into a layered warehouse: the
    curated table, the quarantine table beside it and the curated checks.
    Returns the warehouse."""
    wh = new_warehouse(spark, root)
    ledger = stored(ledger_fingerprint(read_table(spark, root, "load_event")), "ledger")
    rows = visible(spark, root)
    curated = publish(silver.curate(rows), wh, "silver", "curated_lines")
    publish(silver.quarantine(rows), wh, "silver", "quarantine")
    publish(curated_checks(curated), wh, "silver", "curated_checks")
    mark_curated(spark, wh, ledger)
    return wh


def curate_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed, classified charge lines, written with their quarantine and
    checks; the written table is returned."""
    return read_layer(spark, publish_curated(spark, root), "silver", "curated_lines")


def classify_charge_type(spark: SparkSession, root: str) -> DataFrame:
    """Line type, credit flag and charge type per visible raw row."""
    return silver.classify_lines(visible(spark, root))


def quarantine_untypable_values(spark: SparkSession, root: str) -> DataFrame:
    """Field values of visible raw rows that cannot be typed, written to the
    silver layer beside the curated table; the written table is returned."""
    wh = new_warehouse(spark, root)
    publish(silver.quarantine(visible(spark, root)), wh, "silver", "quarantine")
    return read_layer(spark, wh, "silver", "quarantine")


def shipment_cost(spark: SparkSession, root: str) -> DataFrame:
    return gold.shipment_cost(curated_lines(spark, root))


def weekly_spend(spark: SparkSession, root: str) -> DataFrame:
    return gold.weekly_spend(curated_lines(spark, root))


def accessorial_summary(spark: SparkSession, root: str) -> DataFrame:
    return gold.accessorial_summary(curated_lines(spark, root))


def credit_lines(spark: SparkSession, root: str) -> DataFrame:
    return gold.credit_lines(curated_lines(spark, root))


def load_audit_summary(spark: SparkSession, root: str) -> DataFrame:
    return gold.load_audit_summary(curated_lines(spark, root))


def duplicate_charges(spark: SparkSession, root: str) -> DataFrame:
    return gold.duplicate_charges(curated_lines(spark, root))


def shipment_cost_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Shipment cost outliers. The shipment costs feed both the global
    statistics and the flagged rows, so they are computed once and
    checkpointed (one row per shipment, far fewer than lines)."""
    ensure_checkpoint_dir(spark)
    shipments = gold.shipment_cost(curated_lines(spark, root)).checkpoint()
    return gold.shipment_cost_outliers(shipments)


def rows_of_unfinished_loads(spark: SparkSession, root: str) -> DataFrame:
    return loads.rows_of_unfinished_loads(read_table(spark, root, "invoice_row"),
                                          read_table(spark, root, "load_event"))


def load_history_per_file(spark: SparkSession, root: str) -> DataFrame:
    return loads.load_history_per_file(read_table(spark, root, "file_registry"),
                                       read_table(spark, root, "load_event"))
