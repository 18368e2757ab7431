"""K-means clustering of customers and the labels derived from it.

The fit starts from MLlib's k-means|| (seeded) and then runs Lloyd steps as
DataFrame aggregations until the assignment is a fixed point: every point
is at least as close to its own cluster's mean as to any other mean.  Each
step is one pass over the (checkpointed) customer points; only the k
centres (k rows) reach the driver.  Points are hash-partitioned to a count
that follows the row count and sorted by key first, so the seeded start
does not depend on the input layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.materialize import materialize

ROWS_PER_FIT_PARTITION = 50_000


def fit_partitions(df: DataFrame) -> int:
    """Partition count for an iterative fit: one per 50k rows.  It depends only
    on the row count, so the hash layout (and with it the seeded start) is the
    same for any input layout of the same rows and on any cluster."""
    return -(-df.count() // ROWS_PER_FIT_PARTITION) or 1


def nearest_center(features: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre (squared Euclidean), lowest index on ties."""
    best_d, best_i = None, None
    for i, c in enumerate(centers):
        d = None
        for f, v in zip(features, c):
            term = (F.col(f) - F.lit(float(v))) * (F.col(f) - F.lit(float(v)))
            d = term if d is None else d + term
        if best_d is None:
            best_d, best_i = d, F.lit(i)
        else:
            closer = d < best_d
            best_i = F.when(closer, F.lit(i)).otherwise(best_i)
            best_d = F.least(d, best_d)
    return best_i


def _squared_distance(features: Sequence[str], centre: Sequence[float]) -> Column:
    terms = [(F.col(f) - F.lit(float(v))) * (F.col(f) - F.lit(float(v))) for f, v in zip(features, centre)]
    return sum(terms[1:], terms[0])


def kmeans_fixed_point(points: DataFrame, key: str, features: Sequence[str], k: int, seed: int = 42,
                       max_steps: int = 1000) -> tuple[DataFrame, list[list[float]]]:
    """Assigns every row of ``points`` to one of k clusters.

    Returns (points with ``cluster``, centres).  The assignment is a Lloyd
    fixed point: the centres are the means of their clusters and each point
    is nearest to its own centre.  A cluster that runs empty starts anew from
    the point farthest from its centre; when there are fewer distinct points
    than clusters, equal points are split by key, so that no cluster is empty
    as long as there are k rows.  An assignment that has not settled after
    ``max_steps`` raises an error.  No points give no rows and no centres.
    """
    points = points.select(key, *[F.col(f).cast("double").alias(f) for f in features])
    parts = fit_partitions(points)
    base = materialize(points.repartition(parts, key).sortWithinPartitions(key))
    if base.isEmpty():
        return base.withColumn("cluster", F.lit(0)), []
    vec = VectorAssembler(inputCols=list(features), outputCol="_vec").transform(base)
    model = KMeans(k=k, seed=seed, maxIter=300, tol=1e-12, featuresCol="_vec", initMode="k-means||").fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    while len(centres) < k:  # fewer distinct points than k
        centres.append(list(centres[-1]))
    for _ in range(max_steps):
        # One pass per step: the means of the current assignment.  When they
        # equal the centres, the assignment is unchanged by them: a fixed point.
        nearest = nearest_center(features, centres)
        rows = base.groupBy(nearest.alias("_c")).agg(*[F.avg(f).alias(f) for f in features]).collect()
        found = {r["_c"]: [float(r[f]) for f in features] for r in rows}
        means = [found.get(i, centres[i]) for i in range(k)]
        empty = [i for i in range(k) if i not in found]
        if empty:
            away = F.least(*[_squared_distance(features, means[i]) for i in found], F.lit(float("inf")))
            far = base.select(*features, away.alias("_d")).orderBy(F.desc("_d"), *features).first()
            if far is not None and far["_d"] > 0:
                centres = means
                centres[empty[0]] = [float(far[f]) for f in features]
                continue
        moved = max(abs(m - c) for mc, cc in zip(means, centres) for m, c in zip(mc, cc))
        scale = max(1.0, max(abs(v) for cc in centres for v in cc))
        centres = means
        if moved <= 1e-12 * scale:
            break
    else:
        raise RuntimeError(f"k-means has not settled after {max_steps} steps")
    cluster = nearest_center(features, centres).cast("int")
    for i in empty:
        # Every point lies on a centre: move one row of the largest cluster.
        placed = base.select(key, cluster.alias("_c"))
        largest = placed.groupBy("_c").agg(F.count("*").alias("n"), F.min(key).alias("first")).orderBy(F.desc("n"), "_c").first()
        if largest is not None and largest["n"] > 1:
            centres[i] = list(centres[largest["_c"]])
            cluster = F.when(F.col(key) == F.lit(largest["first"]), F.lit(i)).otherwise(cluster)
    return base.withColumn("cluster", cluster), centres


def zscore_columns(df: DataFrame, columns: Sequence[str], fill_null: float | None = None) -> DataFrame:
    """(x - mean) / population sd for each column (0 where constant); nulls
    optionally filled first.  Mean and sd come from one aggregation."""
    cols = {c: F.coalesce(F.col(c).cast("double"), F.lit(fill_null)) if fill_null is not None else F.col(c).cast("double")
            for c in columns}
    filled = df.withColumns(cols)
    stats = filled.select(F.struct(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)])).scalar()
    out = {}
    for i, c in enumerate(columns):
        s = stats[f"s{i}"]
        out[c] = F.when(s == 0, F.lit(0.0)).otherwise((F.col(c) - stats[f"m{i}"]) / s)
    return filled.withColumns(out)


def high_risk_flag(clustered: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """is_high_risk = 1 for the cluster whose summed mean of ``score_cols`` is
    lowest (lowest cluster id on ties), else 0."""
    total = None
    for c in score_cols:
        total = F.avg(c) if total is None else total + F.avg(c)
    per = clustered.groupBy("cluster").agg(total.alias("_score"))
    worst = per.select(F.min_by("cluster", F.struct("_score", "cluster"))).scalar()
    return clustered.withColumn("is_high_risk", (F.col("cluster") == worst).cast("int"))


def risk_levels(clustered: DataFrame, flag: str = "fraud_result", mapping: dict[int, str] | None = None) -> DataFrame:
    """Names clusters by their mean ``flag``: lowest 'Low', highest 'High',
    others 'Medium'.  Ties go to the lower id for 'Low' and the higher id
    for 'High', so both exist whenever there are two clusters or more.

    An explicit ``mapping`` of cluster id to level is used instead when
    given; ids missing from it get NULL."""
    if mapping is not None:
        lookup = F.create_map(*[x for k, v in sorted(mapping.items()) for x in (F.lit(k), F.lit(v))])
        return clustered.withColumn("risk_level", F.try_element_at(lookup, F.col("cluster")))
    rates = clustered.groupBy("cluster").agg(F.avg(flag).alias("_rate"))
    low = rates.select(F.min_by("cluster", F.struct("_rate", "cluster"))).scalar()
    high = rates.select(F.max_by("cluster", F.struct("_rate", "cluster"))).scalar()
    return clustered.withColumn(
        "risk_level", F.when(F.col("cluster") == low, "Low").when(F.col("cluster") == high, "High").otherwise("Medium"))
