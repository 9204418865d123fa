"""Three layers of tables and views that any session can read by layer and name.

``bronze`` lists the raw tables where they are. ``silver`` has views over them,
kept as SQL text, and the stored lines; ``gold`` has the marts. All of it is in the
version file of one folder, so a notebook or dashboard needs only that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from freightledger.operators import gold
from freightledger.operators.loads import visible_rows
from freightledger.operators.silver import curate, header_labels, invoice_lines, layout_names
from freightledger.session import scratch_path
from freightledger.sources.tables import read_table, table_path
from freightledger.sources.versions import VersionedTables

LAYERS = ("bronze", "silver", "gold")
RAW_TABLES = ("file_registry", "load_event", "invoice_row")

_SUCCEEDED = "load_event_id IN (SELECT load_event_id FROM {events} WHERE status = 'SUCCESS')"
# Name, SQL text and the raw tables that it reads.
VIEWS = {
    "staged_file_registry": ("""
        SELECT file_id, original_filename, file_hash_sha256, file_size_bytes, detected_billing_period, first_seen_at, notes
        FROM {registry}""", {"registry": "file_registry"}),
    # The event recorded last says how an attempt stands; of several, a final one.
    "latest_load_state": ("""
        SELECT load_event_id, s.file_id, s.started_at, s.finished_at, s.status, s.rows_read, s.rows_inserted,
               substring(s.error_message, 1, 5000) AS error_message, s.loader_version
        FROM (SELECT load_event_id,
                     max_by(struct(file_id, started_at, finished_at, status, rows_read, rows_inserted, error_message, loader_version),
                            struct(recorded_at, int(coalesce(status IN ('SUCCESS', 'FAILED'), false)), finished_at, status,
                                   rows_inserted)) AS s
              FROM {events} GROUP BY load_event_id)""", {"events": "load_event"}),
    "staged_rows": (f"""
        SELECT bronze_row_id, file_id, load_event_id, row_number, raw_values, ingested_at, size(raw_values) AS raw_values_len
        FROM {{rows}} WHERE {_SUCCEEDED}""", {"rows": "invoice_row", "events": "load_event"}),
    "invoice_cells": (f"""
        SELECT bronze_row_id, file_id, load_event_id, row_number, ingested_at, pos + 1 AS col_index,
               nullif(trim(cell), '') AS cell_value
        FROM {{rows}} LATERAL VIEW posexplode(raw_values) AS pos, cell WHERE {_SUCCEEDED}""",
                      {"rows": "invoice_row", "events": "load_event"}),
}


class PublishedLayers:
    """The layers in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self._tables = spark, VersionedTables(spark, folder)

    def read(self, layer: str, name: str) -> DataFrame:
        """A table or view; an unknown layer or name is an error."""
        if layer not in LAYERS:
            raise KeyError(f"unknown layer {layer!r}")
        return self._tables.read(f"{layer}.{name}")

    def names(self) -> list[tuple[str, str, str]]:
        """``layer, name, kind`` of everything published."""
        return [(*name.split(".", 1), "view" if "view" in entry else "table")
                for name, entry in sorted(self._tables.entries().items())]

    def publish(self, root: str) -> None:
        """Publish the raw tables at ``root`` and all that follows from them.

        Silver and gold are replaced at once when everything is written; the raw
        tables are listed, never written.
        """
        change = self._tables.change()
        for name in RAW_TABLES:
            change.refer(f"bronze.{name}", read_table(self.spark, root, name), table_path(root, name))
        for name, (text, over) in VIEWS.items():
            change.define(f"silver.{name}", text, **{alias: f"bronze.{table}" for alias, table in over.items()})

        def put(name: str, rows: DataFrame) -> DataFrame:
            change.write(name, rows, replacing=None)
            return change.read(name)

        rows = visible_rows(read_table(self.spark, root, "invoice_row"), read_table(self.spark, root, "load_event"))
        names = layout_names(header_labels(read_table(self.spark, root, "layout_header")))
        put("silver.invoice_lines", invoice_lines(rows, names))
        lines = put("silver.curate_invoice_lines", curate(rows))
        shipments = put("gold.shipment_cost", gold.shipment_cost(lines))
        put("gold.shipment_cost_outliers", gold.shipment_cost_outliers(shipments))
        for mart in (gold.weekly_spend, gold.accessorial_summary, gold.credit_lines, gold.load_audit_summary,
                     gold.duplicate_charges):
            put(f"gold.{mart.__name__}", mart(lines))
        change.commit()


def read_published_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish all layers and count what each table and view gives when it is read back by layer and name."""
    layers = PublishedLayers(spark, scratch_path(spark, "published"))
    layers.publish(root)
    found = [(layer, name, kind, layers.read(layer, name).count()) for layer, name, kind in layers.names()]
    return spark.createDataFrame(found, "layer string, name string, kind string, row_count bigint")
