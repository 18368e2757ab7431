"""Classifier training, tuning and scoring with MLlib.

Models are ``pyspark.ml`` pipelines that carry their own preprocessing
(median imputation and population standardization fitted on the training
rows), so a saved model scores raw feature values bound by column name.
Training data is the per-customer table, written once to the checkpoint
folder; every fit is an MLlib job over it.  Grid-search fits run from a
small pool of driver threads so independent fits overlap on the cluster.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, OneVsRest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators import evaluation as ev
from txrisk.operators.materialize import materialize
from txrisk.operators.preprocess import MedianImputer, PopulationScaler

LOGISTIC = "logistic_regression"
BOOSTING = "gradient_boosting"

# Hyper-parameter grids searched per model family, in search order.
LOGISTIC_GRID = [{"C": c} for c in (0.01, 0.1, 1.0, 10.0)]
BOOSTING_GRID = [{"n_estimators": n, "learning_rate": r, "max_depth": d}
                 for n in (50, 100) for r in (0.01, 0.1) for d in (3, 5)]
BOOSTING_DEFAULT = {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 3}
SEED = 42
FIT_THREADS = 4
MOST_FIT_THREADS = 16


class InverseCLogisticRegression(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """L2 logistic regression parameterised by C: minimises
    ``1/2 ||w||^2 + C * sum(log-loss)``.

    MLlib weighs the penalty against the *mean* loss, so the fit counts its
    training rows and uses ``regParam = 1 / (C * n)``; the returned model is
    MLlib's own ``LogisticRegressionModel``.
    """

    C = Param(Params._dummy(), "C", "inverse regularization strength", TypeConverters.toFloat)
    family = Param(Params._dummy(), "family", "binomial or multinomial", TypeConverters.toString)
    featuresCol = Param(Params._dummy(), "featuresCol", "features column", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)

    @keyword_only
    def __init__(self, C=1.0, family="binomial", featuresCol="features", labelCol="label"):
        super().__init__()
        self._setDefault(C=1.0, family="binomial", featuresCol="features", labelCol="label")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame):
        n = df.count()
        lr = LogisticRegression(
            featuresCol=self.getOrDefault(self.featuresCol), labelCol=self.getOrDefault(self.labelCol),
            regParam=1.0 / (self.getOrDefault(self.C) * n), elasticNetParam=0.0, standardization=False,
            family=self.getOrDefault(self.family), maxIter=1000, tol=1e-10, fitIntercept=True)
        return lr.fit(df)


def fit_threads(df: DataFrame) -> int:
    """How many fits run side by side: a fit of few partitions leaves most cores idle."""
    return max(FIT_THREADS, min(df.sparkSession.sparkContext.defaultParallelism, MOST_FIT_THREADS))


def preprocessing(features: Sequence[str], impute: bool = True) -> list:
    """Impute (exact training median) -> standardize (population sd) -> assemble."""
    imp = [f"_imp_{f}" for f in features]
    z = [f"_z_{f}" for f in features]
    stages = []
    if impute:
        stages.append(MedianImputer(inputCols=list(features), outputCols=imp))
        src = imp
    else:
        src = list(features)
    return [*stages, PopulationScaler(inputCols=src, outputCols=z), VectorAssembler(inputCols=z, outputCol="features")]


def classifier_pipeline(features: Sequence[str], classifier, impute: bool = True) -> Pipeline:
    """Preprocessing and classifier as one unit."""
    return Pipeline(stages=[*preprocessing(features, impute), classifier])


def make_classifier(family: str, params: dict, label: str, multiclass: bool = False):
    """MLlib classifier for a model family and its grid parameters."""
    if family == LOGISTIC:
        return InverseCLogisticRegression(C=float(params["C"]), family="multinomial" if multiclass else "binomial",
                                          featuresCol="features", labelCol=label)
    gbt = GBTClassifier(featuresCol="features", labelCol=label, maxIter=int(params["n_estimators"]),
                        stepSize=float(params["learning_rate"]), maxDepth=int(params["max_depth"]),
                        seed=SEED, lossType="logistic")
    if multiclass:
        # One binary model per class, fitted concurrently.
        return OneVsRest(classifier=gbt, featuresCol="features", labelCol=label, parallelism=FIT_THREADS)
    return gbt


def predictions(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """(keep..., probability of class 1 or NULL, predicted) from a fitted pipeline."""
    out = model.transform(df)
    if "probability" in out.columns:
        prob = vector_to_array("probability")[1]
    else:
        prob = F.lit(None).cast("double")
    return out.select(*keep, prob.alias("probability"), F.col("prediction").cast("int").alias("predicted"))


def binary_predictions(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Binary scoring: probability of class 1 and predicted = probability > 0.5."""
    out = predictions(model, df, keep)
    return out.withColumn("predicted", F.when(F.col("probability").isNotNull(),
                                              (F.col("probability") > 0.5).cast("int")).otherwise(F.col("predicted")))


def class1_f1(preds: DataFrame) -> float:
    """F1 of class 1 over a prediction table (0 when undefined)."""
    row = ev.binary_metrics(preds, []).first()
    return float(row["f1"]) if row is not None else 0.0


def after_rounds(model: GBTClassificationModel, df: DataFrame, rounds: int, keep: Sequence[str]) -> DataFrame:
    """(keep..., predicted) by the first ``rounds`` trees of a boosted model.

    Rounds build on each other, so these trees are the model that a fit of that
    many rounds gives.
    """
    trees, weights = model.trees[:rounds], model.treeWeights[:rounds]
    for i, tree in enumerate(trees):
        df = tree.setPredictionCol(f"_tree{i}").transform(df)
    margin = sum((F.col(f"_tree{i}") * F.lit(w) for i, w in enumerate(weights)), F.lit(0.0))
    return df.select(*keep, (margin > 0).cast("int").alias("predicted"))


def shared_fits(grids: dict[str, list[dict]]) -> list[tuple[str, dict, dict[int, int | None]]]:
    """The fits that a grid needs: family, parameters, and its candidates with their numbers of rounds.

    Boosted candidates that differ only in their rounds share the longest fit.
    """
    fits: dict[tuple, tuple[str, dict, dict[int, int | None]]] = {}
    for family, grid in grids.items():
        for i, params in enumerate(grid):
            others = tuple(sorted((k, v) for k, v in params.items() if k != "n_estimators"))
            rounds = params.get("n_estimators")
            _, longest, served = fits.setdefault((family, others), (family, dict(params), {}))
            served[i] = rounds
            if rounds is not None:
                longest["n_estimators"] = max(rounds, longest["n_estimators"])
    return list(fits.values())


def grid_search(train: DataFrame, features: Sequence[str], label: str, fold_col: str,
                grids: dict[str, list[dict]], n_folds: int = 3) -> list[dict]:
    """Mean class-1 F1 over the folds for every (family, params) candidate.

    Returns dicts with model_name, params, mean_f1 and best (highest mean F1
    per family, earlier candidate on ties).  Preprocessing is fitted once per
    fold, as it does not depend on the candidate.
    """
    # Longest fits first (rounds x depth), so the pool does not end on one long fit.
    tasks = [(k, *fit) for fit in shared_fits(grids) for k in range(n_folds)]
    tasks.sort(key=lambda t: -(t[2].get("n_estimators", 1) * t[2].get("max_depth", 1)))

    def prepare(k: int) -> DataFrame:
        steps = Pipeline(stages=preprocessing(features)).fit(train.filter(F.col(fold_col) != k))
        return materialize(steps.transform(train).select(label, fold_col, "features"))

    def run(task) -> list[tuple[str, int, float]]:
        k, family, params, served = task
        model = make_classifier(family, params, label).fit(ready[k].filter(F.col(fold_col) != k))
        held, actual = ready[k].filter(F.col(fold_col) == k), [F.col(label).cast("int").alias("actual")]
        return [(family, i, class1_f1(binary_predictions(model, held, actual) if rounds == params.get("n_estimators")
                                      else after_rounds(model, held, rounds, actual)))
                for i, rounds in served.items()]

    with ThreadPoolExecutor(max_workers=fit_threads(train)) as pool:
        ready = list(pool.map(prepare, range(n_folds)))
        scores = [s for found in pool.map(run, tasks) for s in found]
    rows = []
    for family, grid in grids.items():
        means = [sum(s for f, i, s in scores if f == family and i == j) / n_folds for j in range(len(grid))]
        best = max(range(len(grid)), key=lambda j: (means[j], -j))
        for j, params in enumerate(grid):
            rows.append({"model_name": family, "params": json.dumps(params, sort_keys=False),
                         "param_dict": params, "mean_f1": means[j], "best": j == best})
    return rows


def binary_test_metrics(preds: DataFrame) -> dict:
    """accuracy, precision, recall, f1 (class 1) and exact roc_auc of test predictions."""
    m = ev.binary_metrics(preds, []).first()
    auc = ev.roc_auc(preds.withColumn("_g", F.lit(1)), ["_g"]).first()
    return {"accuracy": float(m["accuracy"]), "precision": float(m["precision"]), "recall": float(m["recall"]),
            "f1": float(m["f1"]), "roc_auc": None if auc is None or auc["auc"] is None else float(auc["auc"])}
