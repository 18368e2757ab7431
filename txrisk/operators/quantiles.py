"""Exact interpolated quantiles without a single-task buffer.

The quantile ``q`` of n values is the value at 0-based position
``(n - 1) * q`` of the sorted values, linearly interpolated between the two
neighbouring positions.  Spark's exact ``percentile`` keeps every distinct
value of a group in one buffer, so a whole column ends up in one task.  This
operator spreads the work instead:

1. count each distinct value per column (hash aggregation, partial per task:
   a value repeated a billion times costs one row per task);
2. cut each column's distinct values into ``buckets`` ranges at approximate
   quantiles of the distinct values, so ranges hold similar numbers of rows;
3. running counts within each (column, range) window, plus the totals of
   the lower ranges (a table of ``buckets`` rows per column) give every
   distinct value its exact rank interval;
4. keep the values whose interval contains a wanted position.

Only the final handful of rows per column and quantile leaves the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, x) for every non-null, non-NaN value of ``columns`` as double."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in columns
    ])).alias("_v")).select("_v.column_name", "_v.x")
    return stacked.filter(F.col("x").isNotNull() & ~F.isnan("x"))


def ranked_values(values: DataFrame, buckets: int = 256) -> tuple[DataFrame, DataFrame]:
    """Each distinct x with its first and last 0-based rank, and the number of values per column.

    Values are counted per distinct value, cut into ranges and ranked within
    each range, so no task holds a whole column.
    """
    counts = values.groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("_c"))
    # Range edges from approximate quantiles of the distinct values.
    fractions = [i / buckets for i in range(1, buckets)]
    edges = counts.groupBy("column_name").agg(
        F.percentile_approx("x", fractions, 10 * buckets).alias("_edges"),
        F.sum("_c").alias("_n"))
    ranged = counts.join(F.broadcast(edges), "column_name").withColumn(
        "_b", F.expr("size(filter(_edges, e -> e < x))"))
    within = Window.partitionBy("column_name", "_b").orderBy("x") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("_cum_in", F.sum("_c").over(within))
    totals = ranged.groupBy("column_name", "_b").agg(F.sum("_c").alias("_bt"))
    lower = Window.partitionBy("column_name").orderBy("_b") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_bt").over(lower), F.lit(0))).drop("_bt")
    ranked = ranged.join(F.broadcast(offsets), ["column_name", "_b"]) \
        .withColumn("_hi", F.col("_off") + F.col("_cum_in") - 1) \
        .withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
    return ranked, edges.select("column_name", "_n")


def band_cuts(values: DataFrame, bands: int) -> DataFrame:
    """``cuts`` per ``column_name``: x has n * k / bands smaller values or more exactly if it exceeds the k-th cut."""
    ranked, sizes = ranked_values(values)
    wanted = sizes.select(F.col("column_name").alias("_cn"), "_n", F.explode(F.sequence(F.lit(1), F.lit(bands - 1))).alias("_cut"))
    wanted = wanted.withColumn("_k", F.expr(f"(_cut * _n + {bands - 1}) div {bands} - 1"))
    hit = ranked.join(F.broadcast(wanted), (F.col("column_name") == F.col("_cn"))
                      & (F.col("_k") >= F.col("_lo")) & (F.col("_k") <= F.col("_hi")))
    return hit.groupBy("column_name").agg(F.array_sort(F.collect_list("x")).alias("cuts"))


def exact_quantiles(values: DataFrame, probs: Sequence[float], buckets: int = 256) -> DataFrame:
    """Exact interpolated quantiles per ``column_name`` of a long (column_name, x) table.

    Returns (column_name, quantile, value).  Columns without values give no rows.
    """
    ranked, edges = ranked_values(values, buckets)
    # Wanted 0-based positions per quantile: floor and ceil of (n - 1) * q.
    wanted = edges.select("column_name", "_n", F.explode(F.array(*[F.lit(float(q)) for q in probs])).alias("quantile"))
    wanted = wanted.withColumn("_pos", (F.col("_n") - 1) * F.col("quantile")) \
        .withColumn("_k0", F.floor("_pos")) \
        .withColumn("_k1", F.least(F.col("_k0") + 1, F.col("_n") - 1))
    at = wanted.select(F.col("column_name").alias("_cn"), "quantile", "_pos", "_k0",
                       F.explode(F.array("_k0", "_k1")).alias("_k")).distinct()
    hit = ranked.join(F.broadcast(at), (F.col("column_name") == F.col("_cn"))
                      & (F.col("_k") >= F.col("_lo")) & (F.col("_k") <= F.col("_hi"))) \
        .select("column_name", "quantile", "_pos", "_k0", "_k", "x")
    return hit.groupBy("column_name", "quantile").agg(
        F.first("_pos").alias("_pos"), F.first("_k0").alias("_k0"),
        F.min_by("x", "_k").alias("_v0"), F.max_by("x", "_k").alias("_v1"),
    ).select(
        "column_name", "quantile",
        (F.col("_v0") + (F.col("_pos") - F.col("_k0")) * (F.col("_v1") - F.col("_v0"))).alias("value"),
    )
