"""DuckDB statements that state what several jobs return.

Each ``<name>.sql`` file computes one job's result over the raw tables
registered as views under their table names. A statement that reads the
``curated`` relation gets the curated-lines statement attached as a common
table expression, and one that reads ``shipments`` gets the shipment-cost
statement. The tests run these with DuckDB and compare them with the Spark
jobs.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def statement(name: str) -> str:
    """The complete DuckDB statement for ``name``."""
    body = _read(name)
    ctes = []
    if name != "shipment_cost" and re.search(r"\b(FROM|JOIN)\s+shipments\b", body, re.I):
        ctes.append(f"shipments AS (\n{statement('shipment_cost')}\n)")
    if name != "curated_lines" and (re.search(r"\b(FROM|JOIN)\s+curated\b", body, re.I)
                                    or ctes):
        ctes.insert(0, f"curated AS (\n{_read('curated_lines')}\n)")
    if not ctes:
        return body
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    query = "\n".join(lines).lstrip()
    if query[:5].upper() == "WITH ":
        return "WITH " + ",\n".join(ctes) + ",\n" + query[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + query


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
