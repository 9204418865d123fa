"""Jobs that evaluate the warehouse's declared checks.

The check suite covers the staged tables, the curated lines and the marts.
``run_quality_checks`` evaluates all 45 declared checks into one report; the
other jobs list the violating values of one kind of check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightledger.functions.classify import LINE_TYPES
from freightledger.operators import gold, quality as q, silver
from freightledger.operators.loads import LOAD_STATUSES, latest_load_state, visible_rows
from freightledger.plans.inputs import curated_lines, published_curated
from freightledger.session import ensure_checkpoint_dir
from freightledger.sources.tables import read_table

CURATED_REQUIRED = ("bronze_row_id", "invoice_number", "account_number", "net_amount", "line_type")


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _tables(spark: SparkSession, root: str):
    registry = read_table(spark, root, "file_registry")
    events = read_table(spark, root, "load_event")
    rows = read_table(spark, root, "invoice_row")
    return registry, events, rows


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Curated lines missing a mandatory value: ``column, bronze_row_id``."""
    curated = curated_lines(spark, root)
    return q.not_null_rows(curated, CURATED_REQUIRED, "bronze_row_id")


def unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values in columns declared unique: ``target, value, occurrences``."""
    registry, events, rows = _tables(spark, root)
    curated = curated_lines(spark, root)
    targets = [
        (registry, "file_id", "file_registry.file_id"),
        (registry, "file_hash_sha256", "file_registry.file_hash_sha256"),
        (latest_load_state(events), "load_event_id", "latest_load_state.load_event_id"),
        (rows, "bronze_row_id", "invoice_row.bronze_row_id"),
        (curated, "bronze_row_id", "curated.bronze_row_id"),
        (gold.shipment_cost(curated), "tracking_number", "shipment_cost.tracking_number"),
        (gold.weekly_spend_unordered(curated), "week_start", "weekly_spend.week_start"),
    ]
    return _union([q.value_counts(q.unique(df, col), col, target) for df, col, target in targets])


def orphan_references(spark: SparkSession, root: str) -> DataFrame:
    """Raw-layer references without a parent: ``relation, value, child_rows``."""
    registry, events, rows = _tables(spark, root)
    relations = [
        (rows, "file_id", registry, "file_id", "invoice_row.file_id"),
        (rows, "load_event_id", events, "load_event_id", "invoice_row.load_event_id"),
        (events, "file_id", registry, "file_id", "load_event.file_id"),
    ]
    out = []
    for child, col, parent, field, name in relations:
        orphans = (q.relationships(child.select(col), col, parent, field)
                   .groupBy(col).agg(F.count(F.lit(1)).alias("child_rows")))
        out.append(orphans.select(F.lit(name).alias("relation"), F.col(col).alias("value"),
                                  "child_rows"))
    return _union(out)


def unaccepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside accepted lists: ``target, value, occurrences``."""
    _, events, _ = _tables(spark, root)
    curated = curated_lines(spark, root)
    return _union([
        q.value_counts(q.accepted_values(curated, "line_type", LINE_TYPES), "line_type",
                       "curated.line_type"),
        q.value_counts(q.accepted_values(events, "status", LOAD_STATUSES), "status",
                       "load_event.status"),
    ])


def repeated_key_combinations(spark: SparkSession, root: str) -> DataFrame:
    """Key tuples declared unique that repeat: ``target, key_values, occurrences``."""
    _, _, rows = _tables(spark, root)
    audit = gold.load_audit_summary(curated_lines(spark, root))
    out = []
    for df, cols, target in ((audit, ("load_event_id", "file_id"), "load_audit_summary"),
                             (rows, ("load_event_id", "row_number"), "invoice_row")):
        repeated = q.unique_combination(df, cols)
        out.append(repeated.select(F.lit(target).alias("target"),
                                   q.key_text(cols).alias("key_values"),
                                   F.col("occurrences").cast("bigint")))
    return _union(out)


def bronze_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Counts of raw-layer constraint violations: ``target, constraint, failures``."""
    registry, events, rows = _tables(spark, root)
    attempts = latest_load_state(events)

    def nn(cols):
        return [q.RowCheck(f"not_null({c})", c, F.col(c).isNull()) for c in cols]

    def labelled(frame, target):
        return frame.select(F.lit(target).alias("target"), F.col("check").alias("constraint"),
                            "failures")

    parts = [
        labelled(q.count_failures(registry, nn(
            ("file_id", "original_filename", "file_hash_sha256", "file_size_bytes", "first_seen_at"))
            + [q.RowCheck("non_negative(file_size_bytes)", "file_size_bytes",
                          F.col("file_size_bytes") < 0)]), "file_registry"),
        labelled(q.count_failures(attempts, nn(
            ("load_event_id", "file_id", "started_at", "status", "rows_read", "rows_inserted"))
            + [q.RowCheck("accepted(status)", "status",
                          F.col("status").isNotNull() & ~F.col("status").isin(*LOAD_STATUSES)),
               q.RowCheck("non_negative(rows_read)", "rows_read", F.col("rows_read") < 0),
               q.RowCheck("non_negative(rows_inserted)", "rows_inserted",
                          F.col("rows_inserted") < 0)]), "load_event"),
        labelled(q.count_failures(rows, nn(
            ("bronze_row_id", "file_id", "load_event_id", "row_number", "raw_values", "ingested_at"))
            + [q.RowCheck("positive(row_number)", "row_number", F.col("row_number") <= 0)]),
            "invoice_row"),
    ]
    grouped = [
        ("file_registry", q.grouped_failures(q.unique(registry, "file_id"), "unique(file_id)", "file_id")),
        ("file_registry", q.grouped_failures(q.unique(registry, "file_hash_sha256"),
                                             "unique(file_hash_sha256)", "file_hash_sha256")),
        ("load_event", q.grouped_failures(q.unique(attempts, "load_event_id"),
                                          "unique(load_event_id)", "load_event_id")),
        ("load_event", q.grouped_failures(q.relationships(attempts, "file_id", registry, "file_id")
                                          .withColumn("occurrences", F.lit(1)),
                                          "references(file_id)", "file_id")),
        ("invoice_row", q.grouped_failures(q.unique(rows, "bronze_row_id"),
                                           "unique(bronze_row_id)", "bronze_row_id")),
        ("invoice_row", q.grouped_failures(
            q.unique_combination(rows.where(F.col("load_event_id").isNotNull()
                                            & F.col("row_number").isNotNull()),
                                 ("load_event_id", "row_number")),
            "unique(load_event_id,row_number)", "load_event_id,row_number")),
        ("invoice_row", q.grouped_failures(q.relationships(rows.select("file_id"), "file_id",
                                                           registry, "file_id")
                                           .withColumn("occurrences", F.lit(1)),
                                           "references(file_id)", "file_id")),
        ("invoice_row", q.grouped_failures(q.relationships(rows.select("load_event_id"),
                                                           "load_event_id", attempts,
                                                           "load_event_id")
                                           .withColumn("occurrences", F.lit(1)),
                                           "references(load_event_id)", "load_event_id")),
    ]
    parts += [labelled(frame, target) for target, frame in grouped]
    return _union(parts).where(F.col("failures") > 0)


def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """All 45 declared checks: ``table, check, column, failures, passed``.

    The curated lines feed five of the checked tables, so they are computed
    once and checkpointed to the shared checkpoint folder.
    """
    ensure_checkpoint_dir(spark)
    registry, events, rows = _tables(spark, root)
    curated = published_curated(spark, root)
    if curated is None:
        curated = silver.curate(visible_rows(rows, events)).checkpoint()
    return quality_report(registry, events, rows, curated)


def quality_report(registry: DataFrame, events: DataFrame, rows: DataFrame,
                   curated: DataFrame, marts: dict | None = None) -> DataFrame:
    """The 45 declared checks over the raw tables and stored curated lines.

    ``marts`` may hold already published mart tables by name
    (``load_audit_summary``, ``weekly_spend``, ``shipment_cost``,
    ``duplicate_charges``, ``shipment_cost_outliers``); missing ones are
    computed from ``curated``.
    """
    marts = dict(marts or {})
    files = silver.staged_file_registry(registry)
    loads = latest_load_state(events)
    staged = silver.staged_rows(visible_rows(rows, events))

    def mart(name, build):
        return marts[name] if name in marts else build()

    audit = mart("load_audit_summary", lambda: gold.load_audit_summary(curated))
    weekly = mart("weekly_spend", lambda: gold.weekly_spend_unordered(curated))
    shipments = mart("shipment_cost", lambda: gold.shipment_cost(curated).checkpoint())
    duplicates = mart("duplicate_charges", lambda: gold.duplicate_charges(curated))
    outliers = mart("shipment_cost_outliers", lambda: gold.shipment_cost_outliers(shipments))

    def with_table(frame, table):
        return frame.select(F.lit(table).alias("table"), "check", "column", "failures")

    def uniq(df, col):
        return q.grouped_failures(q.unique(df, col), "unique", col)

    def rel(df, col, parent, field):
        return q.grouped_failures(q.relationships(df.select(col), col, parent, field)
                                  .withColumn("occurrences", F.lit(1)), "relationships", col)

    nn = q.row_checks_not_null
    parts = [
        with_table(q.count_failures(files, nn(["file_id"])), "staged_file_registry"),
        with_table(uniq(files, "file_id"), "staged_file_registry"),
        with_table(q.count_failures(loads, nn(["load_event_id", "file_id"])), "staged_load_event"),
        with_table(uniq(loads, "load_event_id"), "staged_load_event"),
        with_table(rel(loads, "file_id", files, "file_id"), "staged_load_event"),
        # One scan of the visible rows serves the row checks of the three
        # views built on them. The cell view has one row per array element,
        # so a staged row counts as many cells as its array holds. A cell's
        # col_index is never NULL, and the row it refers to is always there,
        # as cells are taken from these rows.
        q.count_failures(staged, [
            *[q.RowCheck("not_null", c, F.col(c).isNull(), table=t)
              for t in ("staged_rows", "invoice_lines")
              for c in ("bronze_row_id", "file_id", "load_event_id", "row_number")],
            q.RowCheck("not_null", "bronze_row_id", F.col("bronze_row_id").isNull(),
                       weight=F.col("raw_values_len"), table="invoice_cells"),
            q.RowCheck("not_null", "col_index", F.lit(False), table="invoice_cells"),
            q.RowCheck("relationships", "bronze_row_id", F.lit(False), table="invoice_cells"),
        ]),
        with_table(uniq(staged, "bronze_row_id"), "staged_rows"),
        with_table(rel(staged, "file_id", files, "file_id"), "staged_rows"),
        with_table(rel(staged, "load_event_id", loads, "load_event_id"), "staged_rows"),
        with_table(uniq(staged, "bronze_row_id"), "invoice_lines"),
        with_table(q.count_failures(curated, nn(list(CURATED_REQUIRED))
                                    + [q.RowCheck("accepted_values", "line_type",
                                                  ~F.col("line_type").isin(*LINE_TYPES))]),
                   "curated_lines"),
        with_table(uniq(curated, "bronze_row_id"), "curated_lines"),
        with_table(q.count_failures(audit, nn(["load_event_id", "file_id", "invoice_line_rows"])),
                   "load_audit_summary"),
        with_table(q.grouped_failures(q.unique_combination(audit, ("load_event_id", "file_id")),
                                      "unique_combination", "load_event_id,file_id"),
                   "load_audit_summary"),
        with_table(q.count_failures(weekly, nn(["week_start", "invoice_line_rows", "shipment_count",
                                                "total_net_amount", "total_credits",
                                                "total_charges"])), "weekly_spend"),
        with_table(uniq(weekly, "week_start"), "weekly_spend"),
        with_table(q.count_failures(shipments, nn(["tracking_number", "total_shipment_cost",
                                                   "line_count"])), "shipment_cost"),
        with_table(uniq(shipments, "tracking_number"), "shipment_cost"),
        with_table(q.count_failures(duplicates, nn(["tracking_number"])), "duplicate_charges"),
        with_table(q.count_failures(outliers, nn(["tracking_number"])), "shipment_cost_outliers"),
    ]
    report = _union(parts)
    return report.withColumn("passed", F.col("failures") == 0)
