"""A uniform random shuffle into shards of exact sizes.

How many rows each input partition sends to each shard is drawn first, as a
communication matrix with the given row and column sums (multivariate
hypergeometric, so every assignment of rows to shards is equally likely).
Each task then permutes its own rows and deals them by its row of the matrix;
after the exchange the rows of a shard are permuted again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.llm import tables
from txrisk.session import ship_package

SHARDS = 24
SEED = 20_240_229
CELL_ROWS = 10_000


def shard_sizes(rows: int, shards: int) -> np.ndarray:
    """Rows per shard, at most one apart."""
    return rows // shards + (np.arange(shards) < rows % shards)


def draw_counts(room: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``n`` rows fall to each shard when free places are equally likely."""
    places = int(room.sum())
    if places < 10**9:
        return rng.multivariate_hypergeometric(room, n, method="marginals")
    # NumPy's draw ends there; take n distinct places one batch after another.
    taken = np.unique(rng.integers(places, size=n))
    while len(taken) < n:
        taken = np.union1d(taken, rng.integers(places, size=n - len(taken)))
    return np.bincount(np.searchsorted(np.cumsum(room), taken, side="right"), minlength=len(room))


def communication_matrix(sent: list[int], received: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Random counts per partition and shard with the given sums."""
    room, rows = np.array(received, np.int64), []
    for n in sent:
        rows.append(draw_counts(room, n, rng))
        room = room - rows[-1]
    return np.array(rows, np.int64).reshape(len(sent), len(room))


def shuffle_to_shards(df: DataFrame, shards: int = SHARDS, seed: int = SEED,
                      cell_rows: int = CELL_ROWS) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0 within the shard) to all rows.

    ``df`` must give the same rows in the same partitions each time it is
    computed, as a scan of files or a checkpoint does; a partition that changes
    size in between raises an error.  Columns named shard or slot are replaced.
    A shard's second permutation runs in cells of about ``cell_rows`` rows, so
    no task holds a whole shard.  Rows may be null, equal or missing altogether.
    """
    spark = df.sparkSession
    ship_package(spark)
    given = df.drop("shard", "slot")
    df = tables.numbered(given)
    sent = {r["p"]: r["count"] for r in df.groupBy(F.spark_partition_id().alias("p")).count().collect()}
    total = sum(sent.values())
    parts = sorted(sent)
    matrix = communication_matrix([sent[p] for p in parts], shard_sizes(total, shards), np.random.default_rng(seed))
    counts = spark.sparkContext.broadcast(dict(zip(parts, matrix)))
    cells = max(1, -(-total // (shards * cell_rows)))
    cell, order = tables.free_name(df, "cell"), tables.free_name(df, "order_key")
    added = {"shard": pa.int32(), cell: pa.int32(), order: pa.int64()}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        changed = f"partition {part} changed between two reads of the input"
        rng = np.random.default_rng([seed, part])
        own = counts.value.get(part, np.zeros(shards, np.int64))
        labels = rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), own))
        at = 0
        for batch in batches:
            n = batch.num_rows
            if at + n > len(labels):
                raise RuntimeError(changed)
            # One draw per row, so the size of batches does not matter.
            key = rng.integers(1 << 62, size=n)
            new = [labels[at:at + n], (key % cells).astype(np.int32), key // cells]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *map(pa.array, new)], names=[*batch.schema.names, *added])
            at += n
        if at < len(labels):
            raise RuntimeError(changed)

    def dealt(rows: DataFrame) -> DataFrame:
        schema = rows.withColumns({"shard": F.lit(0), cell: F.lit(0), order: F.lit(0).cast("long")}).schema
        return rows.mapInArrow(deal, schema)

    # The same deal over rows without their columns gives the size of each cell.
    sizes = dealt(df.select(F.lit(True).alias("row"))).groupBy("shard", cell).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    first = tables.free_name(df, "first_slot")
    starts = sizes.select("shard", cell, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(first))
    within = Window.partitionBy("shard", cell).orderBy(order)
    return dealt(df).join(starts, ["shard", cell]).withColumn(
        "slot", F.col(first) + F.row_number().over(within) - 1).select(
        *df.columns, "shard", "slot").toDF(*given.columns, "shard", "slot")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most.

    ``size`` is the text's UTF-8 bytes plus 8 (null: none), ``text_crc32`` its
    checksum (null: of no bytes).
    """
    docs = tables.read(spark, data_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shuffle_to_shards(docs).select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
