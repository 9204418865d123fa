"""Staging and curation: from positional raw rows to typed charge lines.

Everything here is a single projection over the visible raw rows (no
shuffle), so it runs inside whole-stage code generation and scales with the
number of scan tasks. The curated table is the single input of every mart;
jobs that build several marts write it once and read it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightledger.functions.classify import charge_type, is_credit, line_type
from freightledger.functions.names import unique_names
from freightledger.functions.parsing import parse_date, parse_decimal, parse_int
from freightledger.functions.text import raw_field, strip_spaces
from freightledger.layout import (
    CURATED_COLUMNS, DATE_FIELDS, DECIMAL_FIELDS, INT_FIELDS, LAYOUT_WIDTH,
    LINEAGE_COLUMNS, TEXT_FIELDS,
)

STAGED_ROW_COLUMNS = ("bronze_row_id", "file_id", "load_event_id", "row_number",
                      "raw_values", "ingested_at")


def as_cell_array(rows: DataFrame) -> DataFrame:
    """Rows whose ``raw_values`` may be JSON array text, with a real array."""
    if isinstance(rows.schema["raw_values"].dataType, T.StringType):
        return rows.withColumn("raw_values", F.from_json("raw_values", "array<string>"))
    return rows


def staged_rows(visible: DataFrame) -> DataFrame:
    """Visible raw rows with ``raw_values_len`` (NULL elements counted)."""
    return as_cell_array(visible).select(*STAGED_ROW_COLUMNS,
                                         F.size("raw_values").cast("int").alias("raw_values_len"))


def staged_file_registry(registry: DataFrame) -> DataFrame:
    """The file registry unchanged, as the staged file table."""
    return registry.select("file_id", "original_filename", "file_hash_sha256", "file_size_bytes",
                           "detected_billing_period", "first_seen_at", "notes")


def invoice_cells(visible: DataFrame) -> DataFrame:
    """One row per visible raw row and array element.

    ``col_index`` is 1-based; ``cell_value`` is the element trimmed of spaces,
    empty as NULL. NULL elements stay as rows; an empty array gives none.
    """
    return visible.select(
        *LINEAGE_COLUMNS, F.posexplode("raw_values").alias("pos", "cell"),
    ).select(
        *LINEAGE_COLUMNS,
        (F.col("pos") + 1).cast("int").alias("col_index"),
        strip_spaces("cell").alias("cell_value"),
    )


def layout_names(header_labels, width: int = LAYOUT_WIDTH) -> list[str]:
    """Column names for the first ``width`` positions from a header record.

    Labels are snake-cased and made unique (see ``unique_names``); the
    lineage column names are reserved. A header shorter than ``width`` is an
    error; extra labels are ignored.
    """
    labels = list(header_labels)
    if len(labels) < width:
        raise ValueError(f"header has {len(labels)} labels, the layout needs {width}")
    return unique_names(labels[:width], reserved=LINEAGE_COLUMNS)


def header_labels(layout_header: DataFrame) -> list:
    """The labels of a header table ordered by position.

    The header is layout metadata of fixed size (one label per column), so
    it is brought to the driver to become a projection.
    """
    rows = layout_header.orderBy("position").select("label").collect()
    return [r["label"] for r in rows]


def header_from_csv(spark: SparkSession, path: str) -> list:
    """The labels of the first record of a header CSV file.

    Spark's CSV reader drops a byte-order mark; an empty label reads as NULL
    and is named like an empty one.
    """
    first = spark.read.option("header", "false").csv(path).first()
    if first is None:
        raise ValueError(f"{path} holds no header record")
    return list(first)


def invoice_lines(visible: DataFrame, names: list[str]) -> DataFrame:
    """Lineage plus one trimmed text column per layout position.

    One ``select`` of ``len(names)`` projections; positions past the end of
    a short array give NULL.
    """
    return visible.select(
        *LINEAGE_COLUMNS,
        *[raw_field(i).alias(name) for i, name in enumerate(names)],
    )


def field_text(visible: DataFrame) -> DataFrame:
    """Lineage plus the space-trimmed text of every curated field.

    Parsing refers to these columns many times (one shape test per accepted
    format); projecting the text first lets Spark compute each trimmed value
    once per row instead of once per reference. Rows that already have this
    form stay as they are, so a job may store them in place of the raw arrays.
    """
    if "raw_values" not in visible.columns:
        return visible
    fields = {**TEXT_FIELDS, **DATE_FIELDS, **INT_FIELDS, **DECIMAL_FIELDS}
    return visible.select(*LINEAGE_COLUMNS,
                          *[raw_field(pos).alias(name) for name, pos in fields.items()])


def typed_lines(texts: DataFrame, keys) -> DataFrame:
    """Typed, classified charge lines from the text of the curated fields.

    ``keys`` are the columns that identify a line and are carried along.
    """
    return texts.select(*keys, *_typed_fields()).select(
        "*",
        line_type("tracking_number").alias("line_type"),
        is_credit("net_amount").alias("is_credit"),
        charge_type().alias("charge_type"),
    )


def _typed_fields() -> list:
    cols = [F.col(name) for name in TEXT_FIELDS]
    cols += [parse_date(name).alias(name) for name in DATE_FIELDS]
    cols += [parse_int(name).alias(name) for name in INT_FIELDS]
    cols += [parse_decimal(name).alias(name) for name in DECIMAL_FIELDS]
    return cols


def _strict_check(texts: DataFrame) -> DataFrame:
    """Fail the job on the first value that cannot be typed."""
    bad = None
    for fields, parser in ((DATE_FIELDS, parse_date), (INT_FIELDS, parse_int),
                           (DECIMAL_FIELDS, parse_decimal)):
        for name in fields:
            cond = F.col(name).isNotNull() & parser(name).isNull()
            bad = cond if bad is None else bad | cond
    message = F.concat(F.lit("untypable value in raw row "), F.col("bronze_row_id").cast("string"))
    # A filter is never pruned away, unlike an unused column.
    return texts.where(F.when(bad, F.raise_error(message)).isNull())


def curate(visible: DataFrame, strict: bool = False) -> DataFrame:
    """Typed, classified charge lines from visible raw rows.

    Values that cannot be typed become NULL here and are reported by
    ``quarantine``; with ``strict`` the job fails on the first such value
    instead. Currencies are carried, never converted.
    """
    texts = field_text(visible)
    if strict:
        texts = _strict_check(texts)
    return typed_lines(texts, LINEAGE_COLUMNS).select(*CURATED_COLUMNS)


def quarantine(visible: DataFrame) -> DataFrame:
    """One row per visible raw row and typed field whose text cannot be parsed.

    NULL or empty text is not checked. Columns: bronze_row_id, field,
    raw_value (the space-trimmed text).
    """
    return untypable_values(field_text(visible), ["bronze_row_id"])


def untypable_values(texts: DataFrame, keys) -> DataFrame:
    """``keys``, ``field`` and ``raw_value`` of every text that cannot be typed."""
    checks = []
    for fields, parser in ((DATE_FIELDS, parse_date), (INT_FIELDS, parse_int),
                           (DECIMAL_FIELDS, parse_decimal)):
        for name in fields:
            text = F.col(name)
            bad = text.isNotNull() & parser(text).isNull()
            checks.append(F.when(bad, F.struct(F.lit(name).alias("field"),
                                              text.alias("raw_value"))))
    failures = texts.select(
        *keys, F.array_compact(F.array(*checks)).alias("failures"))
    return (failures.where(F.size("failures") > 0)
            .select(*keys, F.explode("failures").alias("f"))
            .select(*keys, "f.field", "f.raw_value"))


def classify_lines(visible: DataFrame) -> DataFrame:
    """Line type, credit flag and charge type of each visible raw row."""
    return curate(visible).select("bronze_row_id", "line_type", "is_credit", "charge_type")


def layout_fill_profile(cells: DataFrame) -> DataFrame:
    """How often each column position is filled, to spot layout drift.

    Per ``col_index``: cells, non-NULL cells, distinct non-NULL values and
    the filled share. Positions past a short array are absent.
    """
    return (cells.groupBy("col_index")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("cell_value").alias("filled"),
                 F.count_distinct("cell_value").alias("distinct_values"))
            .withColumn("fill_share", F.col("filled").cast("double") / F.col("rows"))
            .orderBy("col_index"))
