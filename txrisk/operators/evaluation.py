"""Classifier evaluation on prediction tables.

Every function takes a DataFrame of predictions with integer ``actual`` and
``predicted`` columns (plus ``probability`` for AUC) and the grouping
columns that identify one evaluated model (a run id, a model name...).  All
metrics are computed from the confusion counts per (group, actual,
predicted), a table of at most K*K rows per group, so after one partial
aggregation nothing grows with the number of predictions.  A ratio with a
zero denominator is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


AUC_BANDS = 256


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0 (undefined precision, recall, F1...)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def f1_of(precision: Column, recall: Column) -> Column:
    """Harmonic mean of precision and recall, 0 when both are 0."""
    return safe_ratio(F.lit(2.0) * precision * recall, precision + recall)


def confusion_counts(preds: DataFrame, group: Sequence[str]) -> DataFrame:
    """Rows per (group, actual, predicted) that occur."""
    return preds.groupBy(*group, "actual", "predicted").agg(F.count(F.lit(1)).alias("count"))


def confusion_matrix(preds: DataFrame, group: Sequence[str], n_classes: Column) -> DataFrame:
    """Counts for every (actual, predicted) pair of the class set 0..n_classes-1
    of each group, zero cells included.  ``n_classes`` is evaluated per group
    over the aggregate columns ``max_label`` (largest actual or predicted)."""
    counts = confusion_counts(preds, group)
    classes = counts.groupBy(*group).agg(F.max(F.greatest("actual", "predicted")).alias("max_label"))
    grid = (
        classes.withColumn("_k", n_classes)
        .withColumn("actual", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
        .withColumn("predicted", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
        .select(*group, "actual", "predicted")
    )
    return (
        grid.join(counts, [*group, "actual", "predicted"], "left")
        .select(*group, F.col("actual").cast("int"), F.col("predicted").cast("int"),
                F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
    )


def binary_metrics(preds: DataFrame, group: Sequence[str]) -> DataFrame:
    """rows, accuracy and class-1 precision, recall and F1 per group."""
    a, p = F.col("actual"), F.col("predicted")
    agg = preds.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(a == p).alias("_hit"),
        F.count_if((a == 1) & (p == 1)).alias("_tp"),
        F.count_if(p == 1).alias("_pp"),
        F.count_if(a == 1).alias("_ap"),
    )
    precision = safe_ratio(F.col("_tp"), F.col("_pp"))
    recall = safe_ratio(F.col("_tp"), F.col("_ap"))
    return agg.select(
        *group, F.col("rows").cast("bigint").alias("rows"),
        safe_ratio(F.col("_hit"), F.col("rows")).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"), f1_of(precision, recall).alias("f1"),
    )


def with_score_band(by_score: DataFrame, group: Sequence[str]) -> DataFrame:
    """Adds ``_band``, the range of probabilities that a row of distinct probabilities lies in.

    A group's ranges follow each other and hold about equally many rows, wherever
    a model puts most of its scores.
    """
    cuts = by_score.groupBy(*group).agg(F.percentile_approx(
        "probability", [i / AUC_BANDS for i in range(1, AUC_BANDS)]).alias("_cuts"))
    return by_score.join(cuts, list(group)).withColumn(
        "_band", F.size(F.filter("_cuts", lambda cut: cut < F.col("probability")))).drop("_cuts")


def roc_auc(preds: DataFrame, group: Sequence[str]) -> DataFrame:
    """Exact area under the ROC curve per group; tied scores count one half.

    Rows are first reduced to (group, probability) with positive and negative
    counts, so the window that accumulates negatives below each score runs
    over distinct scores only.  NULL when a group has no scored rows or lacks
    one of the classes.
    """
    scored = preds.filter(F.col("probability").isNotNull())
    by_score = scored.groupBy(*group, "probability").agg(
        F.count_if(F.col("actual") == 1).alias("_pos"),
        F.count_if(F.col("actual") == 0).alias("_neg"),
    )
    # Negatives scored below each distinct score: running sums inside
    # probability ranges plus the totals of the lower ranges, so no window
    # holds all of a model's scores at once.
    by_score = with_score_band(by_score, group)
    below = Window.partitionBy(*group, "_band").orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    by_score = by_score.withColumn("_neg_in", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    bands = by_score.groupBy(*group, "_band").agg(F.sum("_neg").alias("_band_neg"))
    lower = Window.partitionBy(*group).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.withColumn("_neg_off", F.coalesce(F.sum("_band_neg").over(lower), F.lit(0))).drop("_band_neg")
    pairs = by_score.join(bands, [*group, "_band"]) \
        .withColumn("_neg_below", F.col("_neg_off") + F.col("_neg_in"))
    per_group = pairs.groupBy(*group).agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") * F.lit(0.5))).alias("_wins"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_n"),
    )
    auc = F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                 F.col("_wins") / (F.col("_p").cast("double") * F.col("_n").cast("double")))
    groups = preds.select(*group).distinct()
    return groups.join(per_group.select(*group, auc.alias("auc")), list(group), "left")


def cutoff_curve(preds: DataFrame, group: Sequence[str]) -> DataFrame:
    """What flagging all rows above a probability does, for every probability of a group.

    Per group and ``cutoff``: flagged rows, their share of actual 1 (precision) and the
    flagged shares of all actual 1 (recall) and 0 (false_positive_rate); undefined
    ratios are 0.  Running counts go over distinct probabilities in ranges of about
    equally many, and the counts of higher ranges are added.
    """
    by_score = preds.filter(F.col("probability").isNotNull()).groupBy(*group, "probability").agg(
        *[F.count_if(F.col("actual") == label).alias(f"_n{label}") for label in (0, 1)], F.count("*").alias("_n"))
    by_score = with_score_band(by_score, group)
    counts = ["_n0", "_n1", "_n"]
    higher = Window.partitionBy(*group, "_band").orderBy(F.desc("probability")).rowsBetween(Window.unboundedPreceding, -1)
    above = Window.partitionBy(*group).orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    bands = by_score.groupBy(*group, "_band").agg(*[F.sum(c).alias(c) for c in counts]).select(
        *group, "_band", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in counts],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in counts])
    flagged = {c: F.coalesce(F.sum(c).over(higher), F.lit(0)) + F.col(f"{c}_above") for c in counts}
    return by_score.join(bands, [*group, "_band"]).withColumns({f"{c}_flagged": x for c, x in flagged.items()}).select(
        *group, F.col("probability").alias("cutoff"), F.col("_n_flagged").cast("bigint").alias("flagged"),
        safe_ratio(F.col("_n1_flagged"), F.col("_n_flagged")).alias("precision"),
        safe_ratio(F.col("_n1_flagged"), F.col("_n1_all")).alias("recall"),
        safe_ratio(F.col("_n0_flagged"), F.col("_n0_all")).alias("false_positive_rate"))


def per_class_metrics(preds: DataFrame, group: Sequence[str]) -> DataFrame:
    """Support, precision, recall and F1 of each class present in ``actual``."""
    counts = confusion_counts(preds, group)
    support = counts.groupBy(*group, F.col("actual").alias("class")).agg(F.sum("count").alias("support"))
    predicted = counts.groupBy(*group, F.col("predicted").alias("class")).agg(F.sum("count").alias("_pred"))
    hits = counts.filter(F.col("actual") == F.col("predicted")).select(
        *group, F.col("actual").alias("class"), F.col("count").alias("_tp"))
    keys = [*group, "class"]
    joined = support.join(predicted, keys, "left").join(hits, keys, "left")
    precision = safe_ratio(F.coalesce(F.col("_tp"), F.lit(0)), F.coalesce(F.col("_pred"), F.lit(0)))
    recall = safe_ratio(F.coalesce(F.col("_tp"), F.lit(0)), F.col("support"))
    return joined.select(
        *group, F.col("class").cast("int").alias("class"), F.col("support").cast("bigint").alias("support"),
        precision.alias("precision"), recall.alias("recall"), f1_of(precision, recall).alias("f1"),
    )


def weighted_metrics(preds: DataFrame, group: Sequence[str]) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 per group."""
    per_class = per_class_metrics(preds, group)
    weighted = per_class.groupBy(*group).agg(
        *[(F.sum(F.col(m) * F.col("support")) / F.sum("support")).alias(m)
          for m in ("precision", "recall", "f1")]
    )
    accuracy = preds.groupBy(*group).agg(
        safe_ratio(F.count_if(F.col("actual") == F.col("predicted")), F.count(F.lit(1))).alias("accuracy"))
    return accuracy.join(weighted, list(group), "left").select(*group, "accuracy", "precision", "recall", "f1")


def pick_best(candidates: DataFrame, partition: Sequence[str], score: Column, tie_order: Sequence[Column]) -> DataFrame:
    """The single best candidate per partition: highest ``score``, then ``tie_order``."""
    w = Window.partitionBy(*partition).orderBy(score.desc_nulls_last(), *tie_order)
    return candidates.withColumn("_pick", F.row_number().over(w)).filter("_pick = 1").drop("_pick")
