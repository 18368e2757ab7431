"""How far values have moved away from a baseline.

Nine exact cuts per column part the baseline into ten bands of nearly equal size.
Only these cuts are broadcast, so both sides are counted in one pass each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.materialize import materialize
from txrisk.operators.quantiles import band_cuts, long_values

BANDS = 10


def population_stability(baseline: DataFrame, current: DataFrame, columns: Sequence[str], bands: int = BANDS) -> DataFrame:
    """``column_name``, ``baseline_mean``, ``current_mean`` and ``psi`` of every column.

    A value's band is ``bands`` times the share of baseline values below it, rounded
    down.  ``psi``, the population stability index, sums (q - p) ln(q / p) over the
    bands' shares p of the baseline and q of the current values; a band that is
    empty on one side counts as half a value there.  Nulls take no part; what
    needs values of a side without any is null.
    """
    base = materialize(long_values(baseline, columns))
    both = base.withColumn("new", F.lit(0)).unionByName(long_values(current, columns).withColumn("new", F.lit(1)))
    cuts = F.broadcast(band_cuts(base, bands))
    placed = both.join(cuts, "column_name", "left").withColumn(
        "band", F.size(F.filter("cuts", lambda cut: cut < F.col("x"))))
    counted = placed.groupBy("column_name", "band").agg(
        *[F.count_if(F.col("new") == side).alias(f"n{side}") for side in (0, 1)],
        *[F.sum(F.when(F.col("new") == side, F.col("x"))).alias(f"sum{side}") for side in (0, 1)])
    one = counted.groupBy("column_name").agg(
        *[F.sum(c).alias(c) for c in ("sum0", "sum1")], *[F.sum(f"n{side}").alias(f"all{side}") for side in (0, 1)],
        F.collect_list(F.struct("n0", "n1")).alias("bands"))
    share = lambda band, side: F.greatest(band[f"n{side}"].cast("double"), F.lit(0.5)) / F.col(f"all{side}")
    psi = F.aggregate("bands", F.lit(0.0), lambda total, b: total + (share(b, 1) - share(b, 0)) * F.log(share(b, 1) / share(b, 0)))
    every = baseline.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return every.join(one, "column_name", "left").select(
        "column_name", F.try_divide("sum0", "all0").alias("baseline_mean"), F.try_divide("sum1", "all1").alias("current_mean"),
        F.when((F.col("all0") > 0) & (F.col("all1") > 0), psi).alias("psi"))
