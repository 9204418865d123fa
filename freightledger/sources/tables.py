"""Reading and writing the warehouse's named tables.

A warehouse is a folder holding one Parquet dataset per table, named
``<table>.parquet`` (a single file or a folder of part files; Spark reads
both the same way). Raw-layer tables are only ever appended to; derived
tables are rewritten whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from freightledger.sources import storage

FILE_REGISTRY_SCHEMA = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("original_filename", T.StringType()),
    T.StructField("file_hash_sha256", T.StringType()),
    T.StructField("file_size_bytes", T.LongType()),
    T.StructField("detected_billing_period", T.StringType()),
    T.StructField("first_seen_at", T.TimestampType()),
    T.StructField("notes", T.StringType()),
])

LOAD_EVENT_SCHEMA = T.StructType([
    T.StructField("load_event_id", T.StringType()),
    T.StructField("file_id", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("loader_version", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

INVOICE_ROW_SCHEMA = T.StructType([
    T.StructField("bronze_row_id", T.LongType()),
    T.StructField("file_id", T.StringType()),
    T.StructField("load_event_id", T.StringType()),
    T.StructField("row_number", T.IntegerType()),
    T.StructField("raw_values", T.ArrayType(T.StringType())),
    T.StructField("ingested_at", T.TimestampType()),
])

DROP_FILE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SHEET_ROW_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("sheet_row", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("decode_error", T.StringType()),
])

LAYOUT_HEADER_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("label", T.StringType()),
])

SCHEMAS = {
    "file_registry": FILE_REGISTRY_SCHEMA,
    "load_event": LOAD_EVENT_SCHEMA,
    "invoice_row": INVOICE_ROW_SCHEMA,
    "drop_file": DROP_FILE_SCHEMA,
    "sheet_row": SHEET_ROW_SCHEMA,
    "layout_header": LAYOUT_HEADER_SCHEMA,
}


class LayeredWarehouse:
    """A read-only warehouse folder with the rows a job appends kept apart.

    Reading a table gives the base folder's rows plus the rows appended in
    ``own``; appending writes to ``own`` only. Jobs can therefore run the
    full ingestion protocol against a warehouse they may not modify, without
    copying it.
    """

    def __init__(self, base: str, own: str):
        self.base = base.rstrip("/")
        self.own = own.rstrip("/")

    def __repr__(self) -> str:
        return f"LayeredWarehouse({self.base!r}, {self.own!r})"


def writable_root(root) -> str:
    """The folder a job writes to: the warehouse itself, or a layered one's own folder."""
    return root.own if isinstance(root, LayeredWarehouse) else root


def table_path(root, name: str) -> str:
    return f"{writable_root(root).rstrip('/')}/{name}.parquet"


def _read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


def read_table(spark: SparkSession, root, name: str) -> DataFrame:
    """Read a named table; known tables are read with their fixed schema."""
    if not isinstance(root, LayeredWarehouse):
        return _read_path(spark, table_path(root, name), name)
    base = _read_path(spark, f"{root.base}/{name}.parquet", name)
    own_path = table_path(root, name)
    if not storage.exists(spark, own_path):
        return base
    return base.unionByName(_read_path(spark, own_path, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = 1) -> DataFrame:
    """A known table as a stream of the files that arrive in it, at most
    ``max_files_per_trigger`` in a micro-batch, or all of them if it is None.

    A table is a folder of part files, as Spark writes it, or one or more
    files ``<table>*.parquet`` directly under ``root``.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if storage.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(root)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def append_table(df: DataFrame, root, name: str) -> None:
    """Append rows to a raw-layer table (a layered warehouse's own folder)."""
    df.write.mode("append").parquet(table_path(root, name))


def overwrite_table(df: DataFrame, root: str, name: str) -> None:
    """Rewrite a derived table whole."""
    df.write.mode("overwrite").parquet(table_path(root, name))
