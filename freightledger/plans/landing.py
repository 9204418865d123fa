"""Jobs over the drop folder and the raw layer's ingestion steps.

The drop folder is given as a table with one row per file (``file_path,
file_name, modified_at, size_bytes, content``), as ``sources.drop_folder``
reads it from storage, and decoded sheet rows as a table with one row per
sheet row (``file_path, sheet_row, cells, decode_error``), as
``sources.workbooks`` decodes them. Jobs that write append to a layered
warehouse (``sources.tables.LayeredWarehouse``): the source folder is read,
never modified or copied, and the appended rows live in a fresh folder under
the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightledger.layout import DEFAULT_LANDING_DIR
from freightledger.operators import bronze
from freightledger.plans import ingestion
from freightledger.session import scratch_path, stored
from freightledger.sources.tables import append_table, read_table
from freightledger.sources.workbooks import decode_workbooks as decode


def _drop(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "drop_file")


def _sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_row")


def list_invoice_files(spark: SparkSession, root: str,
                       landing_dir: str = DEFAULT_LANDING_DIR) -> DataFrame:
    """Candidate workbooks of the drop folder, ordered by path.

    A drop folder without any candidate is an error.
    """
    listed = bronze.list_invoice_files(_drop(spark, root), landing_dir)
    if listed.isEmpty():
        raise FileNotFoundError(f"no invoice workbook in {landing_dir}")
    return listed


def fingerprint_files(spark: SparkSession, root: str) -> DataFrame:
    return bronze.fingerprint(_drop(spark, root))


def billing_period_from_name(spark: SparkSession, root: str) -> DataFrame:
    return bronze.billing_periods(_drop(spark, root))


def register_new_files(spark: SparkSession, root: str,
                       landing_dir: str = DEFAULT_LANDING_DIR, run_time=None) -> DataFrame:
    """Register every unseen candidate hash in the file registry.

    Returns ``file_hash, file_id, original_filename, is_new``. New rows are
    appended to a layered copy of the registry (the source stays untouched).
    """
    warehouse = ingestion.new_warehouse(spark, root)
    candidates = bronze.fingerprinted_candidates(_drop(spark, root), landing_dir)
    reps = bronze.representatives(candidates)
    run_time = run_time or ingestion._now()

    registered = stored(
        bronze.register_files(reps, read_table(spark, warehouse, "file_registry"), run_time),
        "registration")
    append_table(bronze.new_registry_rows(registered), warehouse, "file_registry")
    return registered.select("file_hash", "file_id", "original_filename", "is_new")


def pending_files(spark: SparkSession, root: str,
                  landing_dir: str = DEFAULT_LANDING_DIR) -> DataFrame:
    candidates = bronze.fingerprinted_candidates(_drop(spark, root), landing_dir)
    return bronze.pending_files(bronze.representatives(candidates),
                                read_table(spark, root, "file_registry"),
                                read_table(spark, root, "load_event"))


def decode_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """First-sheet rows of every dropped file, an error row per unreadable file."""
    return decode(_drop(spark, root))


def clean_sheet_cells(spark: SparkSession, root: str) -> DataFrame:
    return bronze.clean_sheet_cells(_sheet_rows(spark, root))


def drop_blank_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    return bronze.drop_blank_sheet_rows(_sheet_rows(spark, root))


def fit_row_width(spark: SparkSession, root: str) -> DataFrame:
    return bronze.fit_row_width(_sheet_rows(spark, root))


def number_kept_rows(spark: SparkSession, root: str) -> DataFrame:
    return bronze.number_kept_rows(_sheet_rows(spark, root))


def append_batch_once(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Append a batch of raw rows to the raw rows at ``root`` idempotently.

    Only rows whose ``(load_event_id, row_number)`` is new, in the table and
    earlier in the batch, are written (append-only, to a layered warehouse,
    so the source stays untouched). Equal content under other keys is kept.
    Returns the resulting table with one row per key, the first stored one
    (smallest ``bronze_row_id``).
    """
    warehouse = ingestion.new_warehouse(spark, root)
    staged_dir = scratch_path(spark, "append-batch")
    target = read_table(spark, warehouse, "invoice_row")
    bronze.append_rows_once(target, batch).write.parquet(f"{staged_dir}/rows.parquet")
    append_table(spark.read.parquet(f"{staged_dir}/rows.parquet"), warehouse, "invoice_row")
    return bronze.first_stored_rows(read_table(spark, warehouse, "invoice_row"))


def ingest_invoice_files(spark: SparkSession, root: str,
                         landing_dir: str = DEFAULT_LANDING_DIR) -> DataFrame:
    """Load the drop folder into a layered warehouse; the per-file report."""
    warehouse = ingestion.new_warehouse(spark, root)
    return ingestion.ingest(spark, warehouse, _drop(spark, root), _sheet_rows(spark, root),
                            landing_dir)


def ingest_named_file(spark: SparkSession, root: str, path: str | None = None,
                      archive_dir: str | None = None) -> DataFrame:
    """Load one file into a layered warehouse; by default the first one whose
    name ends in ``.XLSX``, which a folder listing leaves out. A freshly loaded
    file is copied to ``archive_dir`` if that is given."""
    drop = _drop(spark, root)
    if path is None:
        path = drop.where(F.col("file_path").endswith(".XLSX")).agg(F.min("file_path")).first()[0]
        if path is None:
            raise FileNotFoundError("no file ending in .XLSX")
    return ingestion.ingest_file(spark, ingestion.new_warehouse(spark, root), drop, path,
                                 _sheet_rows(spark, root), archive_dir=archive_dir)


def resume_interrupted_ingest(spark: SparkSession, root: str,
                              landing_dir: str = DEFAULT_LANDING_DIR) -> DataFrame:
    """Retry unfinished registered files in a layered warehouse."""
    warehouse = ingestion.new_warehouse(spark, root)
    return ingestion.resume_interrupted(spark, warehouse, _drop(spark, root),
                                        _sheet_rows(spark, root), landing_dir)


def renamed_duplicate_files(spark: SparkSession, root: str) -> DataFrame:
    return bronze.renamed_duplicate_files(_drop(spark, root),
                                          read_table(spark, root, "file_registry"))


def ingest_summary(report: DataFrame) -> DataFrame:
    """Counts of files and rows per outcome of an ingest report."""
    return report.groupBy("status").agg(F.count(F.lit(1)).alias("files"),
                                        F.sum("rows_inserted").alias("rows_inserted"))
