"""Exact search for the largest inner products.

Vectors are taken in order of falling length, in blocks.  A query is done with
all vectors that are too short to reach its k-th best score.  For the others
the first coordinates after a rotation (the right singular vectors of a sample,
so most of each length comes first) give a partial sum, and Cauchy-Schwarz
bounds the rest.  Only pairs whose bound reaches the k-th best score are
computed in full.  The sample affects speed alone, never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm import tables
from txrisk.session import ship_package

K = 5
SCALE = 256
QUERY_EVERY = 50
QUERY_BLOCK = 2048
VECTOR_BLOCK = 4096
STEP = 512
HEAD_DIMS = 16
SVD_SAMPLE = 20_000

BLOCK = "longest double, ids array<bigint>, vectors binary"
FOUND = "query_id long, vec_id long, score long"


def scaled_vectors(df: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vec_id``, whole-number vector ``v`` (floor of ``scale`` times each component) and its length ``norm``.

    Rows without id or vector, or with a null or non-finite component, are left
    out.  Shorter vectors are filled up with zeros.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = df.select("vec_id", F.col(vector).cast("array<double>").alias("x")).where(
        F.col("vec_id").isNotNull() & F.col("x").isNotNull() & F.forall("x", finite))
    whole = rows.select("vec_id", F.transform("x", lambda x: F.floor(x * scale)).alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    made = tables.saved(whole.withColumn("norm", norm))
    sizes = made.agg(F.max(F.size("v")), F.min(F.size("v"))).first()
    if sizes[0] == sizes[1]:
        return made
    return made.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(sizes[0] or 0) - F.size("v"))))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows of up to ``size`` neighbouring vectors, as packed 64-bit numbers."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, size):
                part = whole.slice(i, size)
                values = part["v"].flatten().to_numpy(zero_copy_only=False).astype("<i8")
                yield pa.RecordBatch.from_pydict(
                    {"longest": [float(np.max(part["norm"].to_numpy()))], "ids": [part["vec_id"].to_pylist()],
                     "vectors": [values.tobytes()]},
                    schema=pa.schema([("longest", pa.float64()), ("ids", pa.list_(pa.int64())), ("vectors", pa.binary())]))

    return rows.select("vec_id", "v", "norm").mapInArrow(pack, BLOCK)


class Rotated:
    """Vectors with their rotated head and the length of what the head leaves out."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        turned = self.vectors @ rotation
        self.head = turned[:, :HEAD_DIMS]
        self.rest = np.sqrt(np.square(turned[:, HEAD_DIMS:]).sum(axis=1))
        self.norm = np.sqrt(np.square(self.vectors).sum(axis=1))


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers held as doubles."""
    if len(a) and len(b) and np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2.0**52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def search(queries: Rotated, reach: np.ndarray, block: Rotated, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of the block (longest vectors first) that can be among a query's k best.

    ``reach`` holds a lower bound on each query's k-th best score.
    """
    reach, found = reach.astype(np.float64), []
    best = np.full((len(queries.ids), k), -np.inf)
    for i in range(0, len(block.ids), STEP):
        part = slice(i, i + STEP)
        # Rounding errors stay far below this share of the product of lengths.
        slack = 1e-9 * queries.norm * block.norm[part].max() + 1e-6
        live = np.flatnonzero(queries.norm * block.norm[part].max() + slack >= reach)
        if not len(live):
            break
        bound = queries.head[live] @ block.head[part].T + np.outer(queries.rest[live], block.rest[part])
        open_pairs = bound + slack[live, None] >= reach[live, None]
        live, columns = live[open_pairs.any(axis=1)], np.flatnonzero(open_pairs.any(axis=0)) + i
        if not len(live):
            continue
        exact = scores(queries.vectors[live], block.vectors[columns])
        kept = (exact >= reach[live, None]) & (queries.ids[live, None] != block.ids[None, columns])
        row, column = np.nonzero(kept)
        found.append((live[row], columns[column], exact[row, column]))
        merged = np.concatenate([best[live], np.where(kept, exact, -np.inf)], axis=1)
        best[live] = -np.partition(-merged, k - 1, axis=1)[:, :k]
        reach[live] = np.maximum(reach[live], best[live].min(axis=1))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    row, column, score = map(np.concatenate, zip(*found))
    last = score >= reach[row]
    row, column, score = row[last], column[last], score[last]
    # Many pairs may tie at the k-th score; the smallest ids among them suffice.
    order = np.lexsort([block.ids[column], -score, row])
    row, column, score = row[order], column[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k], score[place < k]


def _unpack(ids: pa.Scalar, vectors: pa.Scalar, rotation: np.ndarray) -> Rotated:
    own = ids.values.to_numpy()
    return Rotated(own, np.frombuffer(vectors.as_py(), "<i8").reshape(len(own), -1), rotation)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """The ``k`` best partners of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` comes from ``scaled_vectors``.  All rows but the query's own
    id are candidates; ties go to the smaller id.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SVD_SAMPLE).select("v").toPandas()["v"]
    if not len(sample) or not len(sample[0]):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rotation = np.linalg.svd(np.stack(sample).astype(np.float64), full_matrices=True)[2].T if len(sample) < len(
        sample[0]) else np.linalg.svd(np.stack(sample).astype(np.float64), full_matrices=False)[2].T
    longest = vectors.orderBy(F.desc("norm"), "vec_id").limit(VECTOR_BLOCK).toPandas()
    head = Rotated(longest["vec_id"].to_numpy(), np.stack(longest["v"]), rotation)

    def reaches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own = _unpack(batch["ids"][i], batch["vectors"][i], rotation)
                row, _, score = search(own, np.full(len(own.ids), -np.inf), head, k)
                count = np.bincount(row, minlength=len(own.ids))
                reach = np.full(len(own.ids), -np.inf)
                np.minimum.at(least := np.full(len(own.ids), np.inf), row, score)
                reach[count >= k] = least[count >= k]
                shortest = np.min(np.where(own.norm > 0, reach / np.maximum(own.norm, 1e-300), -np.inf))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(i, 1).columns, pa.array([reach.tolist()]), pa.array([float(shortest)])],
                    names=["longest", "ids", "vectors", "reach", "needed"])

    queries = tables.saved(_blocks(vectors.where(is_query), QUERY_BLOCK).mapInArrow(
        reaches, BLOCK + ", reach array<double>, needed double").select(
        F.monotonically_increasing_id().alias("query_block"), "ids", "vectors", "reach", "needed"))
    # One number per block of queries: the length a vector needs to matter to any of them.
    needed = queries.select("query_block", "needed").collect()
    if not needed:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    numbers = F.array(*[F.struct(F.lit(r[0]).alias("b"), F.lit(r[1] * (1 - 1e-9)).alias("n")) for r in needed])
    ordered = vectors.repartitionByRange(F.desc("norm"), "vec_id").sortWithinPartitions(F.desc("norm"), "vec_id")
    candidates = _blocks(ordered, VECTOR_BLOCK).select(
        "longest", F.col("ids").alias("vec_ids"), F.col("vectors").alias("block"), F.explode(F.transform(
            F.filter(numbers, lambda x: x["n"] <= F.col("longest")), lambda x: x["b"])).alias("query_block"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own = _unpack(batch["ids"][i], batch["vectors"][i], rotation)
                block = _unpack(batch["vec_ids"][i], batch["block"][i], rotation)
                row, column, score = search(own, batch["reach"][i].values.to_numpy(), block, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.ids[row]), pa.array(block.ids[column]), pa.array(score)],
                    names=["query_id", "vec_id", "score"])

    pairs = candidates.join(queries.drop("needed"), "query_block").select(
        "ids", "vectors", "reach", "vec_ids", "block").mapInArrow(compare, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth id."""
    vectors = scaled_vectors(tables.read(spark, data_dir, "embeddings"))
    return top_inner_products(vectors, F.col("vec_id") % QUERY_EVERY == 0)
