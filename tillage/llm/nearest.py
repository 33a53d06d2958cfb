"""Nearest neighbours through shifted Hilbert curves.

Vectors are projected on a few random directions and shifted, and ordered by their
place on a Hilbert curve through that space. Each ordering uses other directions and
another shift, so that neighbours parted by one curve meet in another. In every
ordering a query is compared with the vectors in a window around its own place; the
nearest of all windows are its result, with exact distances.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillage.llm.common import saved

ORDERINGS = 6
WINDOW_SHARE = 0.3  # of all vectors, half on each side of the query
DIMENSIONS = 8
BITS = 7
SAMPLE_ROWS = 10_000  # vectors that the scale of the projections is taken from
BLOCK_ROWS = 8_192  # vectors, and queries, that one task holds at a time


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``points``, whole numbers of ``bits`` bits.

    Skilling's transform, for all rows at once: undo the turns from the highest bit
    down, then Gray-encode and interleave. Needs dimensions * bits < 64.
    """
    x = points.T.astype(np.int64).copy()
    dims = len(x)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(dims):
            turned = (x[i] >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turned, below, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            keys = keys << 1 | (x[i] >> bit & 1)
    return keys


@dataclass(frozen=True)
class Curve:
    """One ordering: directions to project on, and where the curve's cube lies on them."""

    directions: np.ndarray
    low: np.ndarray
    width: np.ndarray

    @classmethod
    def fitted(cls, sample: np.ndarray, seed: int) -> Curve:
        chance = np.random.default_rng(seed)
        dims = min(DIMENSIONS, sample.shape[1])
        directions = np.linalg.qr(chance.normal(size=(sample.shape[1], dims)))[0]
        projected = sample @ directions
        width = np.maximum(projected.std(axis=0) * 8, 1e-12)
        shift = chance.uniform(-0.125, 0.125, dims)
        return cls(directions, projected.mean(axis=0) - width * (0.5 + shift), width)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        cells = (vectors @ self.directions - self.low) / self.width * (1 << BITS)
        return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64), BITS)


def _matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _nearest(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple[int, int, float]]:
    """The ``k`` nearest of ``vectors`` for each query, ties to the smaller id."""
    found = []
    lengths = (vectors**2).sum(axis=1)
    for first in range(0, len(queries), 128):
        part = queries[first : first + 128]
        rough = lengths - 2 * part @ vectors.T + (part**2).sum(axis=1)[:, None]
        rough[query_ids[first : first + 128, None] == ids] = np.inf
        for query_id, query, row in zip(query_ids[first : first + 128], part, rough, strict=True):
            # Rounding may reorder nearly equal distances, so those are measured exactly too.
            last = np.partition(row, k - 1)[k - 1] if len(row) > k else np.inf
            slack = 1e-9 * (1 + lengths.max())
            near = np.flatnonzero((row <= last + slack) & np.isfinite(row))
            exact = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], exact))[:k]
            found += [(int(query_id), int(ids[near[i]]), float(exact[i])) for i in best]
    return found


def _usable(rows: DataFrame) -> DataFrame:
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return rows.where(F.col("vec_id").isNotNull() & finite & some).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding")
    )


def nearest_neighbours(
    embeddings: DataFrame,
    query_every: int = 100,
    k: int = 10,
    orderings: int = ORDERINGS,
    window_share: float = WINDOW_SHARE,
) -> DataFrame:
    """The ``k`` nearest rows of ``embeddings`` (vec_id, embedding) found for each query.

    Queries are the rows whose vec_id is divisible by ``query_every``. Returns
    (query_id, rank, vec_id, score), score being the Euclidean distance. Vectors that are
    null, zero or hold null or non-finite numbers take no part, nor do those whose length
    isn't the most common one. Equal distances go to the smaller vec_id; a vec_id that
    occurs again counts once, with its nearest vector. The more alike all distances are,
    the wider windows have to be: ``window_share`` is their size as a share of all rows.
    """
    spark = embeddings.sparkSession
    rows = _usable(embeddings)
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if sizes is None:
        return _ranked(spark.createDataFrame([], schema), k)
    size, count = sizes["size"], sizes["count"]
    rows = rows.where(F.size("embedding") == size)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    curves = [Curve.fitted(_matrix(sample.column(0), size), seed) for seed in range(orderings)]

    @F.arrow_udf("array<long>")
    def keys(vectors: pa.Array) -> pa.Array:
        matrix = _matrix(vectors, size)
        return pa.array(list(np.stack([c.keys(matrix) for c in curves], axis=1)), pa.list_(pa.int64()))

    placed = _with_ranks(
        rows.select("vec_id", "embedding", F.posexplode(keys("embedding")).alias("ordering", "key")), count
    )
    half = -(-int(count * window_share) // 2)
    last = (count - 1) // BLOCK_ROWS
    # Queries are grouped over so many places that a group has about BLOCK_ROWS of them.
    stride = BLOCK_ROWS * query_every
    block = F.floor(F.col("place") / BLOCK_ROWS)

    def stretch(low, high, top: int):
        return F.explode(F.sequence(F.greatest(low, F.lit(0)), F.least(high, F.lit(top))))

    candidates = placed.select(
        "ordering",
        block.alias("block"),
        stretch(
            F.floor((block * BLOCK_ROWS - half) / stride),
            F.floor(((block + 1) * BLOCK_ROWS + half) / stride),
            (count - 1) // stride,
        ).alias("queries"),
        "vec_id",
        "embedding",
    )
    queries = placed.where(F.col("vec_id") % query_every == 0).select(
        F.col("ordering").alias("ordering"),
        stretch(
            F.floor((F.col("place") - half) / BLOCK_ROWS), F.floor((F.col("place") + half) / BLOCK_ROWS), last
        ).alias("block"),
        F.floor(F.col("place") / stride).alias("queries"),
        F.col("vec_id").alias("vec_id"),
        F.col("embedding").alias("embedding"),
    )

    def compare(asked: pa.Table, near: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and near.num_rows:
            found = _nearest(
                asked.column("vec_id").to_numpy(),
                _matrix(asked.column("embedding"), size),
                near.column("vec_id").to_numpy(),
                _matrix(near.column("embedding"), size),
                k,
            )
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["query_id", "vec_id", "score"]
        )

    tile = ["ordering", "block", "queries"]
    found = queries.groupBy(*tile).cogroup(candidates.groupBy(*tile)).applyInArrow(compare, schema)
    return _ranked(found, k)


def _with_ranks(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` with each one's ``place`` in its ordering, from 0; every ordering has ``count`` rows.

    Rows are range-partitioned and numbered within partitions; the sizes of the
    partitions before give the rest.
    """
    ordered = saved(
        rows.repartitionByRange("ordering", "key", "vec_id")
        .sortWithinPartitions("ordering", "key", "vec_id")
        .withColumn("number", F.monotonically_increasing_id()),
        "curve-order",
    )
    part = F.shiftright("number", 33).alias("part")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(part).agg(F.count("*").alias("n"))  # one row a partition
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.col("number").bitwiseAND((1 << 33) - 1)
    return (
        ordered.withColumn("part", part)
        .join(F.broadcast(starts), "part")
        .withColumn("place", F.col("start") + within - F.col("ordering") * count)
    )


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_neighbours(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))
