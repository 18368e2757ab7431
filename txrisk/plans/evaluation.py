"""Jobs over stored holdout predictions of trained risk models.

Each training run stored its test-set predictions (``holdout_predictions``).
These jobs recompute the run's metrics from those rows, compare the latest
run of each model and pick the best model per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import evaluation as ev
from txrisk.operators.calibration import calibration_curve
from txrisk.operators.versions import latest_per_key
from txrisk.sources import tables

MODEL_NAMES = ["logistic_regression", "gradient_boosting"]
# Preferred model when test F1 ties: per task.
TIE_PREFERENCE = {"binary": "logistic_regression", "multiclass": "gradient_boosting"}


def _preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.holdout_predictions(spark, data_dir)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out customers per (actual, predicted) for every run, zero cells
    included; binary runs use classes 0-1, multiclass runs 0..max label."""
    preds = _preds(spark, data_dir)
    n_classes = F.when(F.col("task") == "binary", F.lit(2)).otherwise(F.col("max_label") + 1)
    cm = ev.confusion_matrix(preds, ["run_id", "task"], n_classes)
    return cm.select("run_id", "actual", "predicted", "count")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1 for every binary run."""
    preds = _preds(spark, data_dir).filter(F.col("task") == "binary")
    return ev.binary_metrics(preds, ["run_id", "model_name"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of every binary run (ties count half; NULL when undefined)."""
    preds = _preds(spark, data_dir).filter(F.col("task") == "binary")
    return ev.roc_auc(preds, ["run_id", "model_name"])


def probability_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged customers, precision, recall and false positives of every possible cutoff of each binary run."""
    preds = _preds(spark, data_dir).filter(F.col("task") == "binary")
    return ev.cutoff_curve(preds, ["run_id", "model_name"])


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and corrected risk for every probability of each binary run.

    Reserves and prices need probabilities that match how often customers
    really were high risk."""
    preds = _preds(spark, data_dir).filter(F.col("task") == "binary")
    return calibration_curve(preds, ["run_id"])


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and class present in the truth: support, precision, recall, F1."""
    return ev.per_class_metrics(_preds(spark, data_dir), ["run_id"])


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: accuracy and support-weighted precision, recall and F1."""
    return ev.weighted_metrics(_preds(spark, data_dir), ["run_id", "task", "model_name"])


def _latest_runs(preds: DataFrame) -> DataFrame:
    runs = preds.select("run_id", "trained_at", "task", "model_name").distinct()
    return latest_per_key(runs, ["task", "model_name"],
                          [F.col("trained_at").desc(), F.col("run_id").desc()])


def _run_metrics_long(preds: DataFrame) -> DataFrame:
    """(run_id, metric, value) for every run: binary and multiclass metrics."""
    binary = preds.filter(F.col("task") == "binary")
    b = ev.binary_metrics(binary, ["run_id"]).join(ev.roc_auc(binary, ["run_id"]), "run_id", "left")
    b_long = b.unpivot("run_id", ["accuracy", "precision", "recall", "f1", "auc"], "metric", "value") \
        .withColumn("metric", F.when(F.col("metric") == "auc", "roc_auc").otherwise(F.col("metric")))
    multi = preds.filter(F.col("task") == "multiclass")
    m_long = ev.weighted_metrics(multi, ["run_id"]).unpivot(
        "run_id", ["accuracy", "precision", "recall", "f1"], "metric", "value")
    return b_long.unionByName(m_long)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric-by-model table of the latest run of each model, per task."""
    preds = _preds(spark, data_dir)
    latest = _latest_runs(preds)
    long = latest.join(_run_metrics_long(preds.join(latest.select("run_id"), "run_id", "left_semi")), "run_id")
    return (
        long.groupBy("task", "metric").pivot("model_name", MODEL_NAMES).agg(F.max("value"))
        .select("task", "metric", *[F.col(m).cast("double").alias(m) for m in MODEL_NAMES])
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best latest run per task by test F1 (class-1 F1 for binary, weighted F1
    for multiclass with NULL as -1); ties go to the task's preferred model."""
    preds = _preds(spark, data_dir)
    latest = _latest_runs(preds)
    candidates = preds.join(latest.select("run_id"), "run_id", "left_semi")
    f1 = _run_metrics_long(candidates).filter(F.col("metric") == "f1").select("run_id", F.col("value").alias("f1"))
    cands = latest.join(f1, "run_id", "left")
    score = F.when(F.col("task") == "multiclass", F.coalesce(F.col("f1"), F.lit(-1.0))).otherwise(F.col("f1"))
    preferred = F.when(F.col("task") == "binary", F.col("model_name") == TIE_PREFERENCE["binary"]) \
        .otherwise(F.col("model_name") == TIE_PREFERENCE["multiclass"])
    best = ev.pick_best(cands, ["task"], score, [preferred.desc(), F.col("model_name")])
    return best.select("task", "run_id", "model_name", "f1")


CONFUSION_MATRIX_SQL = """
WITH c AS (SELECT run_id, actual, predicted, count(*) AS n FROM holdout_predictions GROUP BY ALL),
k AS (SELECT run_id, CASE WHEN any_value(task) = 'binary' THEN 2
        ELSE greatest(max(actual), max(predicted)) + 1 END AS k
      FROM holdout_predictions GROUP BY run_id),
g AS (SELECT run_id, a.i AS actual, p.i AS predicted FROM k,
      LATERAL (SELECT unnest(range(k)) AS i) a, LATERAL (SELECT unnest(range(k)) AS i) p)
SELECT g.run_id, CAST(g.actual AS INT) AS actual, CAST(g.predicted AS INT) AS predicted,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c USING (run_id, actual, predicted)
"""

BINARY_METRICS_SQL = """
WITH s AS (
  SELECT run_id, model_name, count(*) AS rows,
    count(*) FILTER (WHERE actual = predicted) AS hit,
    count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp,
    count(*) FILTER (WHERE predicted = 1) AS pp,
    count(*) FILTER (WHERE actual = 1) AS ap
  FROM holdout_predictions WHERE task = 'binary' GROUP BY ALL),
r AS (SELECT *, CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS precision,
                CASE WHEN ap = 0 THEN 0.0 ELSE tp / ap END AS recall FROM s)
SELECT run_id, model_name, CAST(rows AS BIGINT) AS rows, hit / rows AS accuracy, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""

ROC_AUC_SQL = """
WITH b AS (SELECT * FROM holdout_predictions WHERE task = 'binary'),
runs AS (SELECT DISTINCT run_id, model_name FROM b),
s AS (SELECT * FROM b WHERE probability IS NOT NULL),
pairs AS (
  SELECT p.run_id,
    sum(CASE WHEN p.probability > n.probability THEN 1.0 WHEN p.probability = n.probability THEN 0.5 ELSE 0 END) AS w,
    count(*) AS np
  FROM s p JOIN s n ON p.run_id = n.run_id AND p.actual = 1 AND n.actual = 0
  GROUP BY p.run_id)
SELECT runs.run_id, runs.model_name, pairs.w / pairs.np AS auc FROM runs LEFT JOIN pairs USING (run_id)
"""

PROBABILITY_CUTOFFS_SQL = """
WITH s AS (SELECT * FROM holdout_predictions WHERE task = 'binary' AND probability IS NOT NULL),
cutoffs AS (SELECT DISTINCT run_id, model_name, probability AS cutoff FROM s),
counted AS (
  SELECT c.run_id, c.model_name, c.cutoff,
    count(*) FILTER (WHERE probability > cutoff) AS flagged,
    count(*) FILTER (WHERE probability > cutoff AND actual = 1) AS hits,
    count(*) FILTER (WHERE actual = 1) AS ones, count(*) FILTER (WHERE actual = 0) AS zeros,
    count(*) FILTER (WHERE probability > cutoff AND actual = 0) AS misses
  FROM cutoffs c JOIN s USING (run_id) GROUP BY ALL)
SELECT run_id, model_name, cutoff, flagged, coalesce(hits / nullif(flagged, 0), 0) AS precision,
  coalesce(hits / nullif(ones, 0), 0) AS recall, coalesce(misses / nullif(zeros, 0), 0) AS false_positive_rate
FROM counted
"""

PER_CLASS_METRICS_SQL = """
WITH sup AS (SELECT run_id, actual AS class, count(*) AS support FROM holdout_predictions GROUP BY ALL),
pr AS (SELECT run_id, predicted AS class, count(*) AS np FROM holdout_predictions GROUP BY ALL),
tp AS (SELECT run_id, actual AS class, count(*) AS tp FROM holdout_predictions WHERE actual = predicted GROUP BY ALL),
m AS (
  SELECT sup.run_id, sup.class, sup.support,
    CASE WHEN coalesce(np, 0) = 0 THEN 0.0 ELSE coalesce(tp, 0) / np END AS precision,
    coalesce(tp, 0) / sup.support AS recall
  FROM sup LEFT JOIN pr USING (run_id, class) LEFT JOIN tp USING (run_id, class))
SELECT run_id, CAST(class AS INT) AS class, CAST(support AS BIGINT) AS support, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM m
"""

WEIGHTED_METRICS_SQL = """
WITH pc AS (""" + PER_CLASS_METRICS_SQL + """),
acc AS (SELECT run_id, task, model_name, count(*) FILTER (WHERE actual = predicted) / count(*) AS accuracy
        FROM holdout_predictions GROUP BY ALL)
SELECT acc.run_id, task, model_name, accuracy,
  sum(precision * support) / sum(support) AS precision,
  sum(recall * support) / sum(support) AS recall,
  sum(f1 * support) / sum(support) AS f1
FROM acc JOIN pc USING (run_id) GROUP BY acc.run_id, task, model_name, accuracy
"""

_LATEST_RUNS_CTE = """
latest AS (
  SELECT task, model_name, run_id FROM (SELECT DISTINCT run_id, trained_at, task, model_name FROM holdout_predictions)
  QUALIFY row_number() OVER (PARTITION BY task, model_name ORDER BY trained_at DESC, run_id DESC) = 1),
bm AS (""" + BINARY_METRICS_SQL + """),
auc AS (""" + ROC_AUC_SQL + """),
wm AS (""" + WEIGHTED_METRICS_SQL + """)
"""

COMPARE_MODELS_SQL = "WITH " + _LATEST_RUNS_CTE + """,
long AS (
  SELECT run_id, 'accuracy' AS metric, accuracy AS v FROM bm UNION ALL SELECT run_id, 'precision', precision FROM bm
  UNION ALL SELECT run_id, 'recall', recall FROM bm UNION ALL SELECT run_id, 'f1', f1 FROM bm
  UNION ALL SELECT run_id, 'roc_auc', auc FROM auc
  UNION ALL SELECT run_id, 'accuracy', accuracy FROM wm WHERE task = 'multiclass'
  UNION ALL SELECT run_id, 'precision', precision FROM wm WHERE task = 'multiclass'
  UNION ALL SELECT run_id, 'recall', recall FROM wm WHERE task = 'multiclass'
  UNION ALL SELECT run_id, 'f1', f1 FROM wm WHERE task = 'multiclass')
SELECT l.task, m.metric,
  max(v) FILTER (WHERE l.model_name = 'logistic_regression') AS logistic_regression,
  max(v) FILTER (WHERE l.model_name = 'gradient_boosting') AS gradient_boosting
FROM latest l JOIN long m USING (run_id) GROUP BY l.task, m.metric
"""

SELECT_BEST_MODEL_SQL = "WITH " + _LATEST_RUNS_CTE + """,
f AS (SELECT run_id, f1 FROM bm UNION ALL SELECT run_id, f1 FROM wm WHERE task = 'multiclass'),
c AS (
  SELECT l.task, l.run_id, l.model_name, f.f1,
    CASE WHEN l.task = 'multiclass' THEN coalesce(f.f1, -1) ELSE f.f1 END AS score,
    CASE WHEN (l.task = 'binary' AND l.model_name = 'logistic_regression')
           OR (l.task = 'multiclass' AND l.model_name = 'gradient_boosting') THEN 0 ELSE 1 END AS pref
  FROM latest l LEFT JOIN f USING (run_id))
SELECT task, run_id, model_name, f1 FROM c
QUALIFY row_number() OVER (PARTITION BY task ORDER BY score DESC NULLS LAST, pref, model_name) = 1
"""
