"""A counting sketch of bounded size that orders set elements by rarity.

Prefix filters need one order of all elements, rare ones first, that every task
agrees on. Exact counts would take a shuffle of every element. The sketch counts
hashes by cell instead; only elements in clearly crowded cells are moved back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_BITS = 20          # cells of the sketch: 8 MB of counts, however large the input
CHUNK = 1 << 14         # cells that travel together when sketches are added up


def empty_sketch() -> np.ndarray:
    return np.zeros(1 << CELL_BITS, np.int64)


def cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def chunks(counts: np.ndarray) -> list[dict]:
    """The parts of a task's sketch that hold anything, as rows of ``chunk, counts``."""
    return [{"chunk": start // CHUNK, "counts": counts[start:start + CHUNK].astype("<i8").tobytes()}
            for start in range(0, len(counts), CHUNK) if counts[start:start + CHUNK].any()]


def crowding(counts: DataFrame) -> np.ndarray:
    """How far each sketch cell exceeds the usual load, in powers of two."""
    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, data in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist()):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(data, "<i8")
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())],
            names=["chunk", "counts"])

    schema = "chunk int, counts binary"
    partly = (counts.select("chunk", "counts", (F.rand(3) * 32).cast("int").alias("salt"))
              .repartition("chunk", "salt").select("chunk", "counts").mapInArrow(add, schema))
    total = empty_sketch()
    for row in partly.repartition("chunk").mapInArrow(add, schema).toLocalIterator():
        total[row["chunk"] * CHUNK:(row["chunk"] + 1) * CHUNK] = np.frombuffer(row["counts"], "<i8")
    usual = total.mean() + 4 * total.mean() ** 0.5 + 1
    return np.maximum(0, np.log2(np.maximum(total, 1) / usual)).astype(np.uint8)


def prefix_length(n: int, percent: int) -> int:
    """How many first elements of a set of ``n`` must hold one of any set that is similar enough."""
    return n - -(-percent * n // 100) + 1
