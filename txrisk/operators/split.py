"""Seeded train/test splits with exact sizes, and stratified folds.

Membership is a pure function of the key and the seed: every key gets a
64-bit hash of (seed, key), and keys are ranked by (hash, key).  Ranking is
distributed: the hash's top bits cut the keys into ordered buckets, a window
ranks keys inside each bucket, and a small table of bucket sizes turns
those ranks into global ranks.  No window runs without a partition key and
the result does not depend on the input's layout or order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 10  # 1024 ordered buckets from the top bits of the hash


def seeded_hash(key: str, seed: int) -> Column:
    """64-bit hash of (seed, key): the order that decides split membership."""
    return F.xxhash64(F.lit(seed).cast("bigint"), F.col(key))


def hash_rank(df: DataFrame, key: str, seed: int, partition: Sequence[str] = ()) -> DataFrame:
    """Adds ``_rank`` (0-based) of each key within ``partition`` by seeded hash."""
    h = seeded_hash(key, seed)
    ranked = df.withColumn("_h", h).withColumn("_bucket", F.shiftright(F.col("_h"), 64 - BUCKET_BITS))
    in_bucket = Window.partitionBy(*partition, "_bucket").orderBy("_h", key)
    ranked = ranked.withColumn("_r_in", F.row_number().over(in_bucket) - 1)
    sizes = ranked.groupBy(*partition, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*partition).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    keys = [*partition, "_bucket"]
    return ranked.join(F.broadcast(offsets), keys).withColumn("_rank", F.col("_off") + F.col("_r_in")) \
        .drop("_h", "_bucket", "_r_in", "_off")


def random_split(df: DataFrame, key: str, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Adds ``split``: exactly ceil(test_fraction * n) keys get 'test'."""
    n = df.select(F.count(F.lit(1))).scalar()
    n_test = F.ceil(F.lit(test_fraction) * n - F.lit(1e-9))
    ranked = hash_rank(df, key, seed)
    return ranked.withColumn("split", F.when(F.col("_rank") < n_test, "test").otherwise("train")).drop("_rank")


def stratified_quotas(class_counts: dict[int, int], test_fraction: float = 0.2) -> dict[int, int]:
    """Test places per class: floor shares of ceil(f * n), the rest by largest
    remainder, ties to the smaller class label."""
    n = sum(class_counts.values())
    n_test = math.ceil(test_fraction * n - 1e-9)
    base = {c: (n_test * k) // n for c, k in class_counts.items()}
    rema = sorted(class_counts, key=lambda c: (-((n_test * class_counts[c]) % n), c))
    for c in rema[: n_test - sum(base.values())]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, key: str, label: str, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Adds ``split`` keeping each class's share, with exact per-class test sizes.

    Class counts (one row per class) are the only thing brought to the
    driver, to work out the quotas.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    if not counts:
        return df.withColumn("split", F.lit("train"))
    quotas = stratified_quotas(counts, test_fraction)
    quota = F.create_map(*[x for c, q in sorted(quotas.items()) for x in (F.lit(c), F.lit(q))])
    ranked = hash_rank(df, key, seed, [label])
    return ranked.withColumn("split", F.when(F.col("_rank") < quota[F.col(label)], "test").otherwise("train")) \
        .drop("_rank")


def stratified_folds(df: DataFrame, key: str, label: str, n_folds: int = 3, seed: int = 42) -> DataFrame:
    """Adds ``fold`` in 0..n_folds-1: hash rank within the class, modulo n_folds,
    so every fold holds each class's share."""
    ranked = hash_rank(df, key, seed + 1, [label])
    return ranked.withColumn("fold", (F.col("_rank") % n_folds).cast("int")).drop("_rank")
