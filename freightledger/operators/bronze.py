"""Ingestion operators: from dropped files and decoded sheet rows to raw rows.

File contents are only ever hashed where they are scanned; later steps carry
the hash and the path, never the bytes, so no shuffle moves file contents.
Decoded sheet rows are grouped by file only through the file key.

Identifiers are deterministic so that a retried run produces the same ids:
``file_id`` derives from the content hash and ``load_event_id`` from the
``file_id`` and the attempt number.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightledger.functions.names import billing_period
from freightledger.functions.text import clean_cells, fit_width, non_null_count
from freightledger.layout import LAYOUT_WIDTH
from freightledger.session import stored

# Lock files written by spreadsheet editors next to an open workbook.
LOCK_FILE_PREFIX = "~$"
WORKBOOK_SUFFIX = ".xlsx"
SKIPPED_LOAD_ID = "SKIPPED_ALREADY_SUCCESS"
LOADER_VERSION = "v1"

# What identifies a raw row, whatever its id and content.
ROW_KEY = ("load_event_id", "row_number")

# Room for the rows of one load attempt in ``bronze_row_id``.
ROWS_PER_LOAD = 1 << 32


def _uuid_text(seed: Column) -> Column:
    """A UUID-formatted text derived from the SHA-256 of ``seed``."""
    h = F.sha2(seed, 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def file_id_for(file_hash: Column) -> Column:
    return _uuid_text(F.concat(F.lit("file:"), file_hash))


def load_id_for(file_id: Column, attempt: Column) -> Column:
    return _uuid_text(F.concat(F.lit("load:"), file_id, F.lit(":"), attempt.cast("string")))


# Scheme and authority of a URI such as ``file:`` or ``hdfs://host:8020``.
_URI_PREFIX = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _without_scheme(path: str) -> str:
    return re.sub(_URI_PREFIX, "", path)


def candidate_files(drop: DataFrame, landing_dir: str) -> DataFrame:
    """Workbooks directly in ``landing_dir``: name ends in '.xlsx' (exact case),
    not an editor lock file. Zero-byte files and hidden names are kept.

    Paths are compared without scheme and authority, so a folder given as a
    plain path matches the URIs a storage listing returns.
    """
    folder = _without_scheme(landing_dir).rstrip("/")
    parent = F.regexp_replace(F.regexp_replace("file_path", _URI_PREFIX, ""), "/[^/]*$", "")
    in_folder = parent == F.lit(folder)
    return drop.where(in_folder
                      & F.col("file_name").endswith(WORKBOOK_SUFFIX)
                      & ~F.col("file_name").startswith(LOCK_FILE_PREFIX))


def list_invoice_files(drop: DataFrame, landing_dir: str) -> DataFrame:
    """The candidate workbooks, ordered by path."""
    return (candidate_files(drop, landing_dir)
            .select("file_path", "file_name", "size_bytes", "modified_at")
            .orderBy("file_path"))


def fingerprint(files: DataFrame) -> DataFrame:
    """``file_path, file_hash, size_bytes``: lower-case hex SHA-256 and byte size."""
    return files.select("file_path", F.sha2("content", 256).alias("file_hash"),
                        F.length("content").cast("bigint").alias("size_bytes"))


def billing_periods(files: DataFrame) -> DataFrame:
    return files.select("file_path", "file_name", billing_period("file_name").alias("billing_period"))


def fingerprinted_candidates(drop: DataFrame, landing_dir: str) -> DataFrame:
    """Candidates with hash and size."""
    return fingerprinted(candidate_files(drop, landing_dir))


def fingerprinted(files: DataFrame) -> DataFrame:
    """Files with hash and size; the content column is dropped here."""
    return files.select(
        "file_path", "file_name", "modified_at",
        F.sha2("content", 256).alias("file_hash"),
        F.length("content").cast("bigint").alias("size_bytes"))


def representatives(candidates: DataFrame, order=("file_path",)) -> DataFrame:
    """One candidate per hash: the first by ``order`` (binary order).

    Also carries how many candidates share the hash.
    """
    key = F.struct(*[F.col(c) for c in order], F.col("file_path").alias("_path"))
    payload = F.struct("file_path", "file_name", "size_bytes", "modified_at")
    return (candidates.groupBy("file_hash")
            .agg(F.min_by(payload, key).alias("r"), F.count(F.lit(1)).alias("copies"))
            .select("file_hash", "r.file_path", "r.file_name", "r.size_bytes", "r.modified_at",
                    "copies"))


def success_files(events: DataFrame) -> DataFrame:
    """``file_id`` values with at least one SUCCESS event."""
    return events.where(F.col("status") == "SUCCESS").select("file_id").distinct()


def attempts_per_file(events: DataFrame) -> DataFrame:
    """``file_id, attempts``: distinct load attempts per file."""
    return events.groupBy("file_id").agg(F.count_distinct("load_event_id").alias("attempts"))


def register_files(reps: DataFrame, registry: DataFrame, run_time) -> DataFrame:
    """Registration of each candidate hash.

    Columns: ``file_hash, file_id, original_filename, is_new`` plus the new
    registry fields. A registered hash keeps its id and first name; a new
    one gets an id derived from its hash and the representative's name.
    """
    known = registry.select(F.col("file_hash_sha256").alias("file_hash"),
                            F.col("file_id").alias("known_id"),
                            F.col("original_filename").alias("known_name")) \
        .groupBy("file_hash").agg(F.min("known_id").alias("known_id"),
                                  F.min("known_name").alias("known_name"))
    joined = reps.join(known, "file_hash", "left")
    is_new = F.col("known_id").isNull()
    return joined.select(
        "file_hash",
        F.coalesce("known_id", file_id_for(F.col("file_hash"))).alias("file_id"),
        F.coalesce("known_name", "file_name").alias("original_filename"),
        is_new.alias("is_new"),
        "file_path", "file_name", "size_bytes", "modified_at",
        billing_period("file_name").alias("detected_billing_period"),
        F.lit(run_time).cast("timestamp").alias("first_seen_at"),
    )


def new_registry_rows(registered: DataFrame) -> DataFrame:
    """Registry rows for hashes not registered before."""
    return registered.where("is_new").select(
        "file_id", "original_filename", F.col("file_hash").alias("file_hash_sha256"),
        F.col("size_bytes").alias("file_size_bytes"), "detected_billing_period",
        "first_seen_at", F.lit(None).cast("string").alias("notes"))


def pending_files(reps: DataFrame, registry: DataFrame, events: DataFrame) -> DataFrame:
    """Hashes that still need loading: ``file_hash, file_path, file_id, attempts``.

    A hash is done when it is registered and its file has a SUCCESS event.
    """
    known = registry.select(F.col("file_hash_sha256").alias("file_hash"), "file_id") \
        .groupBy("file_hash").agg(F.min("file_id").alias("file_id"))
    with_id = reps.join(known, "file_hash", "left")
    not_done = with_id.join(success_files(events), "file_id", "left_anti")
    return (not_done.join(attempts_per_file(events), "file_id", "left")
            .select("file_hash", "file_path", "file_id",
                    F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts")))


def clean_sheet_cells(sheet_rows: DataFrame) -> DataFrame:
    """Sheet rows with cells stripped of Unicode white space, empty as NULL."""
    return (sheet_rows.where(F.col("cells").isNotNull())
            .select("file_path", "sheet_row", clean_cells("cells").alias("cells")))


def kept_sheet_rows(sheet_rows: DataFrame, min_non_null: int = 1) -> DataFrame:
    """Cleaned rows holding at least ``min_non_null`` values (counted over the
    whole row, before any width change), with ``non_null_cells``."""
    cleaned = clean_sheet_cells(sheet_rows.where(F.col("decode_error").isNull()))
    return (cleaned.withColumn("non_null_cells", non_null_count("cells").cast("int"))
            .where(F.col("non_null_cells") >= min_non_null))


def drop_blank_sheet_rows(sheet_rows: DataFrame, min_non_null: int = 1) -> DataFrame:
    return kept_sheet_rows(sheet_rows, min_non_null).select("file_path", "sheet_row",
                                                            "non_null_cells")


def fit_row_width(sheet_rows: DataFrame, width: int | None = LAYOUT_WIDTH) -> DataFrame:
    """Kept rows with exactly ``width`` cells (cut or NULL-padded); with
    ``width=None`` rows keep their own length."""
    kept = kept_sheet_rows(sheet_rows)
    cells = F.col("cells") if width is None else fit_width("cells", width)
    return kept.select("file_path", "sheet_row", cells.alias("cells"))


def number_rows(kept: DataFrame) -> DataFrame:
    """``row_number``: 1-based rank of each kept row within its file by sheet row.

    The window is partitioned by file, and one file is one worksheet, which
    holds at most 1,048,576 rows, so a partition is bounded however large
    the warehouse grows.
    """
    w = Window.partitionBy("file_path").orderBy("sheet_row")
    return kept.withColumn("row_number", F.row_number().over(w).cast("int"))


def number_kept_rows(sheet_rows: DataFrame) -> DataFrame:
    return number_rows(kept_sheet_rows(sheet_rows)).select("file_path", "sheet_row", "row_number")


def append_rows_once(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` to append to ``target``.

    A row whose ``(load_event_id, row_number)`` already exists in the target,
    or earlier in the batch, is ignored; equal content under other keys is
    kept. Returns only the rows to append.

    The keys alone are compared first, so the wide raw rows of a replayed batch
    are not shuffled to find that nothing is new.
    """
    new = batch.select(*ROW_KEY).distinct().join(target.select(*ROW_KEY), list(ROW_KEY), "left_anti")
    return with_row_keys(batch, stored(new, "new-row-keys")).dropDuplicates(["key"]).drop("key")


def first_stored_rows(table: DataFrame) -> DataFrame:
    """One row per ``(load_event_id, row_number)``: the one with the smallest
    ``bronze_row_id``. Only rows whose key repeats are grouped."""
    repeated = stored(table.groupBy(*ROW_KEY).count().where("count > 1"), "repeated-row-keys")
    first = (with_row_keys(table, repeated).groupBy("key")
             .agg(F.min_by(F.struct(*table.columns), F.col("bronze_row_id")).alias("r")))
    return with_row_keys(table, repeated, "left_anti").drop("key").unionByName(first.select("r.*"))


def with_row_keys(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose key is among ``keys`` (or is not, with ``left_anti``), with
    it as ``key``: a struct, in which NULL equals NULL."""
    key = F.struct(*ROW_KEY).alias("key")
    return rows.select("*", key).join(keys.select(key), "key", how).select(*rows.columns, "key")


def renamed_duplicate_files(drop: DataFrame, registry: DataFrame) -> DataFrame:
    """Hashes carried by two or more dropped files, or by a dropped file and a
    registered one, with the dropped paths and the registered name."""
    hashed = drop.select("file_path", F.sha2("content", 256).alias("file_hash"))
    per_hash = hashed.groupBy("file_hash").agg(
        F.count(F.lit(1)).alias("drop_copies"),
        F.array_sort(F.collect_list("file_path")).alias("file_paths"))
    names = registry.groupBy(F.col("file_hash_sha256").alias("file_hash")) \
        .agg(F.min("original_filename").alias("registered_name"))
    joined = per_hash.join(names, "file_hash", "left")
    return (joined.where((F.col("drop_copies") >= 2) | F.col("registered_name").isNotNull())
            .select("file_hash", "drop_copies", "registered_name", "file_paths"))
