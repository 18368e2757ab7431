"""Profiling of a raw table: shape, fill, distinct values, distributions.

Operators take a DataFrame and a list of columns and return a long table
(one row per column, per value, per bin...).  Each is a fixed number of
aggregation passes over the data, whatever the row count: per-column
statistics are computed side by side in one ``agg`` or after stacking the
columns into (column_name, value) rows, and the few numbers one pass needs
from an earlier one (minimum, maximum, fences) travel as scalar subqueries
or as a broadcast table of one row per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.operators.quantiles import exact_quantiles, long_values


def _missing(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _rows(df_one_row: DataFrame, items: Sequence[Column]) -> DataFrame:
    """Explode an array of structs built from a one-row aggregate into rows."""
    return df_one_row.select(F.explode(F.array(*items)).alias("_r")).select("_r.*")


def schema_profile(df: DataFrame) -> DataFrame:
    """column_name, data_type, position (1-based), non_null and row_count."""
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    items = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            F.lit(i + 1).alias("position"),
            F.col(f"_nn{i}").cast("bigint").alias("non_null"),
            F.col("_rows").cast("bigint").alias("row_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _rows(agg, items)


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column (text compared exactly).

    Columns are stacked into (column_name, value) rows, values rendered as
    text (lossless for integers, doubles and microsecond timestamps); one
    distinct aggregation over all columns, then a count per column.
    """
    columns = list(columns or df.columns)
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _exact_text(df, c).alias("v")) for c in columns
    ])).alias("_v")).select("_v.*").filter(F.col("v").isNotNull())
    counts = stacked.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    return names.join(counts, "column_name", "left").select(
        "column_name", F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"))


def _exact_text(df: DataFrame, c: str) -> Column:
    """A text form of the value that keeps distinct values distinct (doubles by
    value, so -0.0 and 0.0 count once)."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        x = F.col(c).cast("double")
        return F.when(x == 0, F.lit("0.0")).otherwise(x.cast("string"))
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(F.col(c)).cast("string")
    return F.col(c).cast("string")


def approx_distinct_counts(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column.

    Columns are stacked into (column_name, 64-bit hash of the value) rows and
    estimated with one sketch per column group: fixed memory per column and
    task, partial sketches merged after the exchange.  ``rsd`` 0.01 keeps the
    estimate well inside 5 % of the exact count.  NULL stays NULL (Spark's
    hash of NULL is a constant), so missing values are never counted.
    """
    columns = list(columns or df.columns)
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))).alias("h"))
        for c in columns])).alias("_v")).select("_v.*")
    est = stacked.groupBy("column_name").agg(F.approx_count_distinct("h", rsd).cast("double").alias("distinct_estimate"))
    # Every column gets a row, also when it is empty.
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    return names.join(est, "column_name", "left").select(
        "column_name", F.coalesce(F.col("distinct_estimate"), F.lit(0.0)).alias("distinct_estimate"))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing values per column; NaN counts as missing in floating columns."""
    columns = list(columns or df.columns)
    agg = df.agg(*[F.count_if(_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(columns)])
    return _rows(agg, [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("nulls"))
                       for i, c in enumerate(columns)])


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std (NULL below 2 values), min, exact p25/p50/p75, max."""
    values = long_values(df, columns)
    moments = values.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"), F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"), F.min("x").alias("min"), F.max("x").alias("max"))
    q = exact_quantiles(values, [0.25, 0.5, 0.75]).groupBy("column_name").pivot(
        "quantile", [0.25, 0.5, 0.75]).agg(F.first("value"))
    q = q.toDF("column_name", "p25", "p50", "p75")
    return moments.join(q, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, share and rank of each non-null value (rendered as text) per column.

    Rank 1 is the largest count; ties go to the smaller text (code points).
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_v")).select("_v.*").filter(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    per_col = Window.partitionBy("column_name")
    ranked = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc())
    return counts.select(
        "column_name", "value", F.col("count").cast("bigint").alias("count"),
        (F.col("count") / F.sum("count").over(per_col)).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def calendar_counts(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Rows per hour (0-23), weekday (Monday 0) and month (1-12) of ``time_col``."""
    t = F.col(time_col)
    parts = df.filter(t.isNotNull()).select(F.explode(F.array(
        F.struct(F.lit("hour").alias("part"), F.hour(t).alias("bucket")),
        F.struct(F.lit("weekday").alias("part"), F.weekday(t).alias("bucket")),
        F.struct(F.lit("month").alias("part"), F.month(t).alias("bucket")),
    )).alias("_p")).select("_p.*")
    return parts.groupBy("part", "bucket").agg(F.count(F.lit(1)).cast("bigint").alias("count")) \
        .select("part", F.col("bucket").cast("int").alias("bucket"), "count")


def _range_stats(values: DataFrame) -> DataFrame:
    """Per column: n, min, max, sample std; a constant column's range widened by 0.5."""
    stats = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("min"), F.max("x").alias("max"),
        F.stddev_samp("x").alias("std"))
    same = F.col("min") == F.col("max")
    return stats.withColumn("lo", F.when(same, F.col("min") - 0.5).otherwise(F.col("min"))) \
        .withColumn("hi", F.when(same, F.col("max") + 0.5).otherwise(F.col("max")))


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """Equal-width bin counts between each column's min and max; the max falls
    in the last bin; empty bins are kept with count 0."""
    values = long_values(df, columns)
    stats = _range_stats(values).withColumn("w", (F.col("hi") - F.col("lo")) / bins)

    def edge(i: Column) -> Column:
        return F.col("lo") + i * F.col("w")

    guess = F.floor((F.col("x") - F.col("lo")) / F.col("w")).cast("int") + 1
    binned = values.join(F.broadcast(stats.select("column_name", "lo", "w")), "column_name") \
        .withColumn("_g", guess) \
        .withColumn("_g", F.when(F.col("x") < edge(F.col("_g") - 1), F.col("_g") - 1)
                    .when(F.col("x") >= edge(F.col("_g")), F.col("_g") + 1).otherwise(F.col("_g"))) \
        .withColumn("bin", F.least(F.greatest(F.col("_g"), F.lit(1)), F.lit(bins)))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("column_name", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int").alias("bin"),
        edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def kernel_density(df: DataFrame, columns: Sequence[str], points: int = 200, hist_bins: int = 50) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced points from min to max.

    Bandwidth h = s * n^(-1/5) (sample deviation s).  Values are reduced to
    (column, value, count); the grid (``points`` rows per column, derived
    from each column's min, max, n and s) is broadcast and equi-joined on the
    column name, and a grouped sum adds each value's kernel at each point.
    Join and partial aggregation run fused in one code-generated stage, so
    the per-point rows are never stored or shuffled: each task sends at most
    ``points`` partial sums per column.  ``scaled_count`` = density * n *
    (max - min) / hist_bins.  Constant columns give no rows.
    """
    values = long_values(df, columns)
    by_value = values.groupBy("column_name", "x").agg(F.count(F.lit(1)).alias("c"))
    stats = values.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
        F.stddev_samp("x").alias("s"))
    grid = (stats.filter((F.col("hi") > F.col("lo")) & (F.col("s") > 0))
            .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
            .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
            .withColumn("gx", F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1))
            .select("column_name", "point", "gx", "h", "n", "lo", "hi"))
    z = (F.col("gx") - F.col("x")) / F.col("h")
    sums = by_value.join(F.broadcast(grid), "column_name").groupBy("column_name", "point").agg(
        F.sum(F.col("c") * F.exp(F.lit(-0.5) * z * z)).alias("_s"),
        F.first("gx").alias("x"), F.first("h").alias("h"), F.first("n").alias("n"),
        F.first("lo").alias("lo"), F.first("hi").alias("hi"))
    density = F.col("_s") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return sums.select(
        "column_name", F.col("point").cast("int").alias("point"), "x", density.alias("density"),
        (density * F.col("n") * (F.col("hi") - F.col("lo")) / F.lit(hist_bins)).alias("scaled_count"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation for every ordered pair (diagonal included) over the
    rows where both are non-null; NULL (never an error) with fewer than two
    such rows or a constant variable.

    Each row is stacked into one (pair, x, y) row per unordered pair and one
    grouped aggregation computes the co-moments of every pair.
    """
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"),
                 F.col(b).cast("double").alias("y")) for a, b in pairs])).alias("_p")).select("_p.*")
    moments = stacked.groupBy("a", "b").agg(
        F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"))
    den = F.sqrt(F.col("sxx") * F.col("syy"))
    corr = F.when(den > 0, F.col("sxy") / den)
    corr = F.when(corr > 1.0, F.lit(1.0)).when(corr < -1.0, F.lit(-1.0)).otherwise(corr)
    both = moments.select(F.explode(F.array(
        F.struct(F.col("a").alias("x"), F.col("b").alias("y"), corr.alias("corr")),
        F.struct(F.col("b").alias("x"), F.col("a").alias("y"), corr.alias("corr")))).alias("_r")).select("_r.*")
    return both.dropDuplicates(["x", "y"])


def iqr_fences(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: exact q1, q3, iqr and the 1.5 * iqr fences."""
    values = long_values(df, columns)
    q = exact_quantiles(values, [0.25, 0.75]).groupBy("column_name").pivot("quantile", [0.25, 0.75]) \
        .agg(F.first("value")).toDF("column_name", "q1", "q3")
    return q.withColumn("iqr", F.col("q3") - F.col("q1")) \
        .withColumn("lower_fence", F.col("q1") - 1.5 * F.col("iqr")) \
        .withColumn("upper_fence", F.col("q3") + 1.5 * F.col("iqr"))


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Quartiles, fences, whiskers (most extreme values inside the fences) and
    the count of values strictly outside the fences."""
    fences = iqr_fences(df, columns)
    values = long_values(df, columns).join(F.broadcast(fences), "column_name")
    x = F.col("x")
    inner = values.groupBy("column_name").agg(
        F.min(F.when(x >= F.col("lower_fence"), x)).alias("whisker_low"),
        F.max(F.when(x <= F.col("upper_fence"), x)).alias("whisker_high"),
        F.count_if((x < F.col("lower_fence")) | (x > F.col("upper_fence"))).cast("bigint").alias("outliers"))
    return fences.join(inner, "column_name").select(
        "column_name", "q1", "q3", "iqr", "lower_fence", "upper_fence", "whisker_low", "whisker_high", "outliers")


def iqr_outliers(df: DataFrame, columns: Sequence[str], id_cols: Sequence[str]) -> DataFrame:
    """One row per stored row and column whose value lies strictly outside the fences."""
    fences = iqr_fences(df, columns)
    stacked = df.select(*id_cols, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("outlier_value")) for c in columns
    ])).alias("_v")).select(*id_cols, "_v.*")
    joined = stacked.join(F.broadcast(fences.select("column_name", "lower_fence", "upper_fence")), "column_name")
    v = F.col("outlier_value")
    return joined.filter((v < F.col("lower_fence")) | (v > F.col("upper_fence"))) \
        .select(*id_cols, "column_name", "outlier_value", "lower_fence", "upper_fence")


def iqr_cap(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every row with ``columns`` (as double) clipped to their IQR fences; NULL stays NULL.

    Fit, then apply: the fences (one small row per column) are computed once
    and the clipping is a projection with literal bounds.
    """
    fences = {r["column_name"]: (r["lower_fence"], r["upper_fence"]) for r in iqr_fences(df, columns).collect()}
    out = {}
    for c in columns:
        x = F.col(c).cast("double")
        if c not in fences:
            out[c] = x
            continue
        lo, hi = fences[c]
        out[c] = F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x)
    return df.withColumns(out)


def constant_impute(df: DataFrame, columns: Sequence[str], value: str = "missing") -> DataFrame:
    """Fill NULLs in text ``columns`` with a marker category (a projection)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in columns})


def mode_impute(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill NULLs in ``columns`` with the column's most frequent value (ties:
    smallest).  One aggregation finds all modes (its buffers hold one count
    per distinct value of these low-cardinality columns); filling is then a
    projection with literal values."""
    modes = df.agg(*[F.mode(F.col(c), deterministic=True).alias(c) for c in columns]).first()
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(modes[c]).cast(df.schema[c].dataType)) for c in columns})


def segment_rates(df: DataFrame, columns: Sequence[str], flag: str) -> DataFrame:
    """Rows, flagged rows and flag rate per value (text; NULL is its own segment) of each column."""
    stacked = df.select(F.col(flag), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("_v")).select("_v.*", flag)
    return stacked.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.count_if(F.col(flag) == 1).cast("bigint").alias("frauds"),
    ).withColumn("fraud_rate", F.col("frauds") / F.col("transactions"))
