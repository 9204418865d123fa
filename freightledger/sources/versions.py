"""Stored tables and views of one folder that change together.

Each table is a list of *parts*, Parquet folders that are written once and never
changed. A version of the folder is a small file that names the parts of every
table and the text of every view. A change writes new parts first and the version
file last, so readers see all of it or nothing: a job that stops midway leaves the
last version as it was, and the next run starts from there. Parts that a change
doesn't touch are shared between versions.

One job at a time may change a folder; a second one fails when it commits.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freightledger.operators.quality import FailedChecks, RowCheck, observed_failures
from freightledger.sources import storage

WHOLE = "whole"     # part of tables that aren't divided, and of rows without a value to divide by


class VersionedTables:
    """Tables and views by name; any session that knows the folder can read them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _versions(self) -> list[str]:
        return sorted(n for n in storage.child_names(self.spark, f"{self.folder}/versions") if n.endswith(".json"))

    def entries(self) -> dict[str, dict]:
        """What the current version says of each name."""
        names = self._versions()
        return json.loads(storage.read_text(self.spark, f"{self.folder}/versions/{names[-1]}")) if names else {}

    def names(self) -> list[str]:
        return sorted(self.entries())

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """A table, or only some of its parts, or a view."""
        return read_entry(self.spark, self.entries(), name, parts)

    def change(self) -> Change:
        return Change(self)


def read_entry(spark: SparkSession, entries: dict[str, dict], name: str, parts: Iterable[str] | None = None) -> DataFrame:
    """A table or view as one version describes it."""
    if name not in entries:
        raise KeyError(f"no table or view {name!r}; there are {', '.join(sorted(entries)) or 'none'}")
    entry = entries[name]
    if "view" in entry:
        return spark.sql(entry["view"], **{alias: read_entry(spark, entries, source) for alias, source in entry["over"].items()})
    wanted = None if parts is None else set(parts)
    return _read(spark, entry["schema"], [path for part, path in entry["parts"] if wanted is None or part in wanted])


def _read(spark: SparkSession, schema: dict, paths: list[str]) -> DataFrame:
    schema = StructType.fromJson(schema)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


class Change:
    """New parts and views, visible to other readers only after ``commit``."""

    def __init__(self, tables: VersionedTables):
        self._tables, self.spark = tables, tables.spark
        self._number = len(tables._versions())
        self.before = tables.entries()
        self.after = copy.deepcopy(self.before)

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """A table with what this change has written so far."""
        return read_entry(self.spark, self.after, name, parts)

    def write(self, name: str, rows: DataFrame, part: str | None = None, replacing: Iterable[str] | None = (),
              checks: Sequence[RowCheck] = ()) -> None:
        """Add rows to a table, in place of the given parts (None: of all).

        ``part``, an SQL expression, divides the rows: its few different values name
        their parts. ``checks`` are evaluated while the rows are written. If any fails,
        ``FailedChecks`` is raised and the rows don't become part of the table.
        """
        schema = json.loads(rows.schema.json())
        rows, failures = observed_failures(rows, checks)
        replaced = None if replacing is None else set(replacing)
        old = self.after.get(name, {}).get("parts", [])
        kept = [] if replaced is None else [entry for entry in old if entry[0] not in replaced]
        path = f"{self._tables.folder}/tables/{name}/{uuid.uuid4().hex}"
        if part is None:
            rows.write.parquet(path)
            fresh = [[WHOLE, path]]
        else:
            # Evenly sized files per part, however uneven the parts are.
            (rows.withColumn("part", F.coalesce(F.expr(part).cast("string"), F.lit(WHOLE))).hint("rebalance", "part")
             .write.partitionBy("part").parquet(path))
            fresh = [[child.removeprefix("part="), f"{path}/{child}"]
                     for child in storage.child_names(self.spark, path) if child.startswith("part=")]
        if fresh and (failed := failures()):  # without any row there are no counts
            raise FailedChecks(name, failed)
        self.after[name] = {"schema": schema, "parts": kept + fresh}

    def refer(self, name: str, rows: DataFrame, path: str) -> None:
        """List a table that is stored elsewhere and stays as it is."""
        self.after[name] = {"schema": json.loads(rows.schema.json()), "parts": [[WHOLE, path]]}

    def define(self, name: str, text: str, **over: str) -> None:
        """A view: an SQL text with ``{alias}`` for each table or view that it reads."""
        self.after[name] = {"view": text, "over": over}

    def differing(self, name: str) -> tuple[DataFrame, DataFrame]:
        """The rows of a table in parts that this change took out, and in those that it added."""
        old, new = (entries.get(name, {}).get("parts", []) for entries in (self.before, self.after))
        schema = self.after[name]["schema"]
        return (_read(self.spark, schema, [path for part, path in old if [part, path] not in new]),
                _read(self.spark, schema, [path for part, path in new if [part, path] not in old]))

    def commit(self) -> None:
        storage.write_new_text(self.spark, f"{self._tables.folder}/versions/{self._number:08d}.json", json.dumps(self.after))


def parts_of(rows: DataFrame, part: str | None) -> list[str]:
    """The names of the parts that rows fall in; ``part`` divides them, as in ``Change.write``."""
    name = F.lit(WHOLE) if part is None else F.coalesce(F.expr(part).cast("string"), F.lit(WHOLE))
    return [row[0] for row in rows.select(name.alias("part")).distinct().collect()]
