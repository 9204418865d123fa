"""Nearest neighbours by inner product with an inverted multi-index.

Both halves of a vector are quantised on their own, so ``k`` centroids a half
give ``k * k`` cells. A query visits cells in the order of its summed distance to
their two centroids, which a heap yields without looking at all of them, until
the cells hold enough vectors. Those are ranked by the exact inner product.

The nearest vectors by distance have the largest inner products only if all are
equally long. So each half gets one more component that makes it as long as the
longest such half, and queries have 0 there.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightledger.session import stored

SAMPLE = 20_000     # vectors that the centroids are fitted on, at most
SHARE = 0.5         # share of all vectors that a query looks at, at least
LEAST = 2_000       # the same as a number
BLOCK = 8_192       # vectors that one task looks at
QUERIES = 4_096     # queries that one task answers for them


def _clean(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Usable vectors: all components finite, not all of them 0."""
    values = F.col(vector_column)
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), values.alias("vector"))
            .where(finite & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()))


def fit_centroids(sample: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of k-means, started from spread-out rows."""
    rng = np.random.default_rng(11)
    centres = sample[rng.permutation(len(sample))[:k]].copy()
    for _ in range(rounds):
        nearest = _distances(sample, centres).argmin(1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0][:, None]
        centres[sizes == 0] = sample[rng.integers(0, len(sample), (sizes == 0).sum())]
    return centres


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows ** 2).sum(1)[:, None] - 2 * rows @ centres.T + (centres ** 2).sum(1)


def levelled(rows: np.ndarray, longest: float) -> np.ndarray:
    """Rows with one more component, ``sqrt(longest**2 - |row|**2) - longest``.

    Taking ``longest`` off moves all rows alike, which keeps their distances and
    the digits of short rows beside a very long one.
    """
    squares = (rows ** 2).sum(1)
    rest = np.sqrt(np.maximum(0, longest ** 2 - squares))
    return np.column_stack([rows, -squares / (rest + (longest or 1))])


def query_distances(queries: np.ndarray, centres: np.ndarray, longest: float) -> np.ndarray:
    """Squared distances of queries to centroids of levelled rows, less ``longest**2``."""
    return _distances(queries, centres[:, :-1]) + centres[:, -1] * (centres[:, -1] + 2 * longest)


def visited_distance(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: float) -> float:
    """Visit cells by growing ``left[i] + right[j]`` until they hold ``wanted`` vectors: the last one's distance."""
    rows, columns = np.argsort(left, kind="stable").tolist(), np.argsort(right, kind="stable").tolist()
    near, wide = np.sort(left).tolist(), np.sort(right).tolist()
    heap, held, distance = [(near[0] + wide[0], 0, 0)], 0, 0.0
    while heap and held < wanted:
        distance, i, j = heapq.heappop(heap)
        held += sizes[rows[i]][columns[j]]
        if j + 1 < len(columns):
            heapq.heappush(heap, (near[i] + wide[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (near[i + 1] + wide[0], i + 1, 0))
    return distance


def inner_products(query: np.ndarray, components: np.ndarray) -> np.ndarray:
    """Inner products with vectors given by component, added up in that order.

    Equal vectors get equal products, wherever they stand, so ties stay ties.
    """
    products = np.zeros(components.shape[1])
    for value, column in zip(query.tolist(), components):
        products += value * column
    return products


def _largest(products: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest products; of equal ones, the first."""
    if len(products) <= k:
        return np.arange(len(products))
    floor = np.partition(products, len(products) - k)[len(products) - k]
    above = np.flatnonzero(products > floor)
    return np.concatenate([above, np.flatnonzero(products == floor)[:k - len(above)]])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, centroids: int | None = None,
                       share: float = SHARE, id_column: str = "vec_id", vector_column: str = "embedding"
                       ) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest found for each query.

    Queries are looked up among ``vectors`` without the row of their own id.
    Vectors that are null, zero, of an unusual length, or hold null or
    non-finite components take no part, and neither do rows without an id.
    Centroids are fitted on a bounded sample; every vector is indexed. Without
    ``centroids``, each half gets four times the fourth root of the number of
    vectors, up to 256, so that the number of cells grows as the square root.
    """
    spark = vectors.sparkSession
    base = _clean(vectors, id_column, vector_column)
    middle = F.greatest(F.lit(1), F.floor(F.size("vector") / 2).cast("int"))

    def longest_part(start: Column | int, length: Column) -> Column:
        squares = F.aggregate(F.slice("vector", start, length), F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        return F.sqrt(F.max(squares))

    usual = (base.groupBy(F.size("vector").alias("n"))
             .agg(F.count(F.lit(1)).alias("count"), longest_part(1, middle).alias("left"),
                  longest_part(middle + 1, F.size("vector")).alias("right"))
             .orderBy(F.desc("count"), "n").first())
    schema = "query_id bigint, vec_id bigint, score double"
    if usual is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size, total, longest = usual["n"], usual["count"], (usual["left"], usual["right"])
    base = base.where(F.size("vector") == size)
    half = max(1, size // 2)
    centroids = centroids or min(256, round(4 * total ** 0.25))
    sample = np.array([row["vector"] for row in
                       base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toLocalIterator()])
    centres = spark.sparkContext.broadcast(
        [fit_centroids(levelled(part, most), centroids) for part, most in zip((sample[:, :half], sample[:, half:]), longest)])

    def halves(column: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        rows = np.stack(column.to_numpy()).astype(np.float64)
        return rows[:, :half], rows[:, half:]

    def distances(column: pd.Series) -> list[np.ndarray]:
        return [query_distances(part, centre, most) for part, centre, most in zip(halves(column), centres.value, longest)]

    @F.pandas_udf("int")
    def cell_of(column: pd.Series) -> pd.Series:
        left, right = (_distances(levelled(part, most), centre)
                       for part, centre, most in zip(halves(column), centres.value, longest))
        return pd.Series(left.argmin(1) * right.shape[1] + right.argmin(1)).astype("int32")

    indexed = stored(base.withColumn("cell", cell_of("vector")), "vector-index")
    sizes = np.zeros([len(part) for part in centres.value], np.int64)
    for row in indexed.groupBy("cell").count().toLocalIterator():  # one row per cell
        sizes.flat[row["cell"]] = row["count"]
    sizes = sizes.tolist()
    wanted = max(LEAST, share * total)

    @F.pandas_udf("double")
    def reach(column: pd.Series) -> pd.Series:
        return pd.Series([visited_distance(a, b, sizes, wanted) for a, b in zip(*distances(column))])

    asked = stored(_clean(queries, id_column, vector_column).where(F.size("vector") == size)
                   .withColumn("reach", reach("vector")), "vector-queries")
    # The queries meet all vectors in blocks; a block's cells say which vectors a query looks at.
    blocks, parts = -(-total // BLOCK), -(-asked.count() // QUERIES)
    asking = (asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .groupBy("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, parts))).alias("part")))
    holding = (indexed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(0, parts - 1)))))
               .groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                        F.col("part").cast("bigint").alias("part")))

    def compare(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
        if len(some) and len(block):
            block = block.sort_values("vec_id")
            ids, cells = block["vec_id"].to_numpy(), block["cell"].to_numpy()
            components = np.ascontiguousarray(np.stack(block["vector"].to_numpy()).astype(np.float64).T)
            i, j = np.divmod(cells, len(sizes[0]))
            for own, vector, limit, left, right in zip(some["vec_id"], some["vector"], some["reach"],
                                                       *distances(some["vector"])):
                rounding = 1e-9 * (1 + np.abs(left).max() + np.abs(right).max())
                seen = np.flatnonzero((left[i] + right[j] <= limit + rounding) & (ids != own))
                products = inner_products(vector.astype(np.float64), components[:, seen])
                best = _largest(products, k)
                found.append(pd.DataFrame({"query_id": own, "vec_id": ids[seen[best]], "score": products[best]}))
        return pd.concat(found)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asking.cogroup(holding).applyInPandas(compare, schema)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
