"""Training, selection, persistence and scoring jobs.

Binary track: predict ``is_high_risk`` from the nine raw behaviour numbers.
Multiclass track: predict the proxy ``risk_cluster`` from six behaviour
features.  Metrics measure agreement with the proxy labels, not real
defaults.  Every fitted binary model is stored with its preprocessing under
its logged run.  The scoring jobs use the model that the latest training chose,
and train first if there is none yet.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.operators import evaluation as ev
from txrisk.operators import features as feat
from txrisk.operators import model_store, split, train
from txrisk.operators.features import SCORING_FEATURES
from txrisk.operators.materialize import materialize, publish, sized_for_fitting
from txrisk.plans import labels
from txrisk.plans.customers import clean_transactions
from txrisk.plans.landing import upsert_landing_transactions
from txrisk.plans.requests import valid_score_requests
from txrisk.session import work_path

EXPERIMENT = "wallet_risk"
BINARY_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")
MULTICLASS_FEATURES = ["log_monetary", "frequency", "log_avg_transaction_amount", "night_ratio",
                       "freq_financial_services", "freq_airtime"]
RUN_LOG_SCHEMA = T.StructType([
    T.StructField("experiment", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("run_name", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])


def binary_store_path(spark: SparkSession, data_dir: str) -> str:
    """Where the binary models of all training runs are stored."""
    return work_path(spark, data_dir, "models", "binary")


def run_log_path(spark: SparkSession, data_dir: str) -> str:
    """The appended table of logged training runs."""
    return work_path(spark, data_dir, "run_log")


# ---------------------------------------------------------------- binary track

def binary_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id, the nine raw features, is_high_risk and the split (seed 42)."""
    raw_all = materialize(labels.customer_raw_features(spark, data_dir))
    labelled = labels.labelled_customers(spark, data_dir, raw_all).select("customer_id", "is_high_risk")
    table = raw_all.select("customer_id", *SCORING_FEATURES).join(labelled, "customer_id")
    table = split.stratified_split(table, "customer_id", "is_high_risk", labels.SEED, 0.2)
    return sized_for_fitting(table.select("customer_id", *[F.col(c).cast("double").alias(c) for c in SCORING_FEATURES],
                                    F.col("is_high_risk").cast("double").alias("is_high_risk"), "split"))


def _fit_binary(table: DataFrame, family: str, params: dict) -> PipelineModel:
    train_rows = table.filter(F.col("split") == "train")
    return train.classifier_pipeline(SCORING_FEATURES, train.make_classifier(family, params, "is_high_risk")) \
        .fit(train_rows)


def _test_predictions(model: PipelineModel, table: DataFrame) -> DataFrame:
    test_rows = table.filter(F.col("split") == "test")
    return train.binary_predictions(model, test_rows,
                                    ["customer_id", F.col("is_high_risk").cast("int").alias("actual")])


def logistic_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) on the nine raw features; test predictions."""
    table = binary_training_table(spark, data_dir)
    model = _fit_binary(table, train.LOGISTIC, {"C": 1.0})
    return _test_predictions(model, table).select("customer_id", "actual", "probability", "predicted")


def gbt_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 rounds, rate 0.1, depth 3); test predictions."""
    table = binary_training_table(spark, data_dir)
    model = _fit_binary(table, train.BOOSTING, train.BOOSTING_DEFAULT)
    return _test_predictions(model, table).select("customer_id", "actual", "probability", "predicted")


BINARY_GRIDS = {train.LOGISTIC: train.LOGISTIC_GRID, train.BOOSTING: train.BOOSTING_GRID}


def search_rows(table: DataFrame, rows_per_partition: int = 250_000) -> DataFrame:
    """Training rows with their fold, written for many fits side by side.

    The fits together occupy the cluster, so each needs only a few large partitions.  Boosting
    caches its rows anew for every tree, which costs more the more partitions there are.
    """
    return sized_for_fitting(split.stratified_folds(table.filter(F.col("split") == "train"),
                                                    "customer_id", "is_high_risk", 3, labels.SEED), rows_per_partition)


def _grid(table: DataFrame, grids: dict[str, list[dict]] = BINARY_GRIDS) -> list[dict]:
    return train.grid_search(search_rows(table), SCORING_FEATURES, "is_high_risk", "fold", grids)


def grid_search_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-fold stratified search of both families' grids by class-1 F1."""
    rows = _grid(binary_training_table(spark, data_dir))
    return spark.createDataFrame([(r["model_name"], r["params"], float(r["mean_f1"]), bool(r["best"])) for r in rows],
                                 "model_name string, params string, mean_f1 double, best boolean")


def _append_run_log(spark: SparkSession, path: str, results: list[dict], experiment: str) -> None:
    now = dt.datetime.now(dt.timezone.utc)
    rows = []
    for r in results:
        for key, value in r["params"].items():
            rows.append((experiment, r["run_id"], r["model_name"], "param", key, float(value), now))
        for key in BINARY_METRICS:
            v = r["metrics"][key]
            rows.append((experiment, r["run_id"], r["model_name"], "metric", key, None if v is None else float(v), now))
    spark.createDataFrame(rows, RUN_LOG_SCHEMA).write.mode("append").parquet(path)


def fit_and_store(table: DataFrame, store: str, run_log: str, experiment: str = EXPERIMENT,
                  grids: dict[str, list[dict]] = BINARY_GRIDS) -> list[dict]:
    """Tune, refit, evaluate and store each model family, choose one and log all runs.

    ``table`` has customer_id, the nine features, is_high_risk and split.  The
    log is written last, so every logged run has its stored model.
    """
    grid = _grid(table, grids)
    results = []
    for family in grids:
        best = next(r for r in grid if r["model_name"] == family and r["best"])
        model = _fit_binary(table, family, best["param_dict"])
        preds = materialize(_test_predictions(model, table))
        results.append({"model_name": family, "run_id": uuid.uuid4().hex, "params": best["param_dict"], "model": model,
                        "scores": preds.select("customer_id", "probability"), "metrics": train.binary_test_metrics(preds)})
    winner = best_binary([r["metrics"]["f1"] for r in results])
    for i, r in enumerate(results):
        r["is_best"] = i == winner
    model_store.store_training(
        [model_store.FittedRun(r["run_id"], r["model_name"], r["model"], r["scores"], r["is_best"]) for r in results],
        table.filter(F.col("split") == "test"), store)
    _append_run_log(table.sparkSession, run_log, results, experiment)
    return results


def best_binary(f1: list[float]) -> int:
    """The model with the highest test F1; a tie goes to the first, the logistic one."""
    return max(range(len(f1)), key=lambda i: (f1[i], -i))


def run_binary_training(spark: SparkSession, data_dir: str, experiment: str = EXPERIMENT) -> list[dict]:
    """Whole binary job: tune, refit, evaluate, store, choose and log both families."""
    return fit_and_store(binary_training_table(spark, data_dir), binary_store_path(spark, data_dir),
                         run_log_path(spark, data_dir), experiment)


def train_binary_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family: best parameters, test metrics and whether it was chosen."""
    rows = [(r["model_name"], json.dumps(r["params"]), *[r["metrics"][m] for m in BINARY_METRICS], r["is_best"])
            for r in run_binary_training(spark, data_dir)]
    return spark.createDataFrame(rows, "model_name string, best_params string, accuracy double, precision double, "
                                       "recall double, f1 double, roc_auc double, is_best boolean")


def training_run_log(spark: SparkSession, data_dir: str, experiment: str = EXPERIMENT) -> DataFrame:
    """The run table after one more binary training run (earlier runs kept)."""
    run_binary_training(spark, data_dir, experiment)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(run_log_path(spark, data_dir))


def _stored_training(spark: SparkSession, data_dir: str) -> list[model_store.StoredRun]:
    """The runs of the latest training, which happens first if there was none."""
    store = binary_store_path(spark, data_dir)
    runs = model_store.latest_training(spark, store)
    if not runs:
        run_binary_training(spark, data_dir)
        runs = model_store.latest_training(spark, store)
    return runs


def load_binary_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The binary model that the latest training chose; trained first when there is none.

    A model that exists but cannot be read raises its error.
    """
    return next(r for r in _stored_training(spark, data_dir) if r.chosen).model()


def model_save_reload(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save the chosen binary model to ``path``, replacing an earlier one there, and load it again.

    Shows for each held-out customer the probability that the model gave when it
    was trained and the one that it gives when read back from ``path``.
    """
    run = next(r for r in _stored_training(spark, data_dir) if r.chosen)
    path = path or work_path(spark, data_dir, "exports", "binary_model")
    run.model().write().overwrite().save(path)
    loaded = train.binary_predictions(PipelineModel.load(path), run.held_out().select("customer_id", *SCORING_FEATURES), ["customer_id"])
    return run.scores().withColumnRenamed("probability", "probability_saved").join(
        loaded.select("customer_id", F.col("probability").alias("probability_loaded")), "customer_id")


def recomputed_metrics(runs: list[model_store.StoredRun], run_log: DataFrame) -> DataFrame:
    """Logged metrics beside those of each stored model's predictions for its held-out rows."""
    spark = run_log.sparkSession
    rows = []
    for run in runs:
        again = train.binary_test_metrics(_test_predictions(run.model(), run.held_out()))
        rows += [(run.run_id, run.run_name, metric, again[metric]) for metric in BINARY_METRICS]
    found = spark.createDataFrame(rows, "run_id string, run_name string, metric string, recomputed double")
    logged = run_log.where("kind = 'metric'").select("run_id", F.col("key").alias("metric"), F.col("value").alias("logged"))
    return found.join(logged, ["run_id", "metric"], "left").select("run_id", "run_name", "metric", "logged", "recomputed")


def reload_logged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model of the latest training: its logged test metrics and those of the model as stored."""
    runs = _stored_training(spark, data_dir)
    return recomputed_metrics(runs, spark.read.schema(RUN_LOG_SCHEMA).parquet(run_log_path(spark, data_dir)))


def score_features(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """risk_probability (class-1 probability, or the 0/1 prediction without
    probabilities) and is_high_risk = risk_probability > 0.5."""
    missing = [c for c in SCORING_FEATURES if c not in df.columns]
    if missing:
        raise ValueError(f"scoring input lacks required columns: {missing}")
    out = train.predictions(model, df.select(*keep, *[F.col(c).cast("double") for c in SCORING_FEATURES]), keep)
    prob = F.coalesce(F.col("probability"), F.col("predicted").cast("double"))
    return out.select(*keep, prob.alias("risk_probability"), (prob > 0.5).cast("int").alias("is_high_risk"))


def batch_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every valid scoring request with the saved best binary model."""
    model = load_binary_model(spark, data_dir)
    scores = score_features(model, valid_score_requests(spark, data_dir), ["request_id", "customer_id"])
    scores = materialize(scores)
    scores.write.mode("overwrite").parquet(work_path(spark, data_dir, "request_scores"))
    return scores


def score_all_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every customer from their own transactions' nine raw features."""
    model = load_binary_model(spark, data_dir)
    clean = materialize(clean_transactions(spark, data_dir).select("customer_id", "amount", "event_time"))
    raw = feat.customer_rfm(clean).join(feat.customer_modal_time(clean), "customer_id")
    scores = materialize(score_features(model, raw, ["customer_id"]))
    scores.write.mode("overwrite").parquet(work_path(spark, data_dir, "customer_scores"))
    return scores


def refreshed_features(clean: DataFrame, merged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nine features per customer before and after landed transactions were merged in.

    Only customers with a landed transaction, or with one that a landed version
    replaced, are worked out anew.  The others keep their numbers but for recency, as the
    latest time of all transactions may have moved.
    """
    landed = merged.where("source = 'landing'")
    replaced = clean.join(landed.select("transaction_id"), "transaction_id", "left_semi")
    changed = materialize(landed.select("customer_id").union(replaced.select("customer_id")).dropna().distinct())
    before = materialize(feat.customer_rfm(clean).join(feat.customer_modal_time(clean), "customer_id"))
    spend = feat.customer_rfm(merged)
    kept = before.drop("recency").join(changed, "customer_id", "left_anti").join(
        spend.select("customer_id", "recency"), "customer_id")
    new = spend.join(changed, "customer_id", "left_semi").join(
        feat.customer_modal_time(merged.join(changed, "customer_id", "left_semi")), "customer_id")
    return before, kept.unionByName(new)


def compare_scores(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each customer's scores on both sides, and whether the risk flag was raised or cleared."""
    side = lambda scores, name: scores.select("customer_id", F.col("risk_probability").alias(f"probability_{name}"),
                                              F.col("is_high_risk").alias(f"is_high_risk_{name}"))
    old, new = F.col("is_high_risk_before"), F.col("is_high_risk_after")
    change = (F.when(old.isNull(), "new").when(new.isNull(), "gone").when(old < new, "raised")
              .when(old > new, "cleared").otherwise("same"))
    return side(before, "before").join(side(after, "after"), "customer_id", "full").withColumn("change", change)


def refresh_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly landed exports and show how they change the customers' scores under the saved model.

    The new scores are also written as a table of their own.
    """
    model = load_binary_model(spark, data_dir)
    clean = materialize(clean_transactions(spark, data_dir).select("customer_id", "transaction_id", "amount", "event_time"))
    before, after = (score_features(model, side, ["customer_id"])
                     for side in refreshed_features(clean, upsert_landing_transactions(spark, data_dir)))
    after = publish(after, work_path(spark, data_dir, "tables", "refreshed_customer_scores"))
    return compare_scores(before, after)


# ------------------------------------------------------------ multiclass track

def multiclass_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id, six behaviour features (NULL as 0), risk_cluster and a random 80/20 split."""
    levels = labels.proxy_risk_levels(spark, data_dir)
    table = levels.select("customer_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                           for c in MULTICLASS_FEATURES],
                          F.col("risk_cluster").cast("double").alias("risk_cluster"))
    return sized_for_fitting(split.random_split(table, "customer_id", labels.SEED, 0.2))


def _fit_multiclass(table: DataFrame, family: str, params: dict | None = None) -> PipelineModel:
    params = params or ({"C": 1.0} if family == train.LOGISTIC else train.BOOSTING_DEFAULT)
    clf = train.make_classifier(family, params, "risk_cluster", multiclass=True)
    pipe = train.classifier_pipeline(MULTICLASS_FEATURES, clf, impute=False)
    return pipe.fit(table.filter(F.col("split") == "train"))


def _multiclass_predictions(model: PipelineModel, table: DataFrame) -> DataFrame:
    test_rows = table.filter(F.col("split") == "test")
    return model.transform(test_rows).select(
        "customer_id", F.col("risk_cluster").cast("int").alias("actual"),
        F.col("prediction").cast("int").alias("predicted"))


def logistic_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression (C = 1) on six behaviour features; test predictions."""
    table = multiclass_training_table(spark, data_dir)
    return _multiclass_predictions(_fit_multiclass(table, train.LOGISTIC), table)


def gbt_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest boosted trees (100 rounds, rate 0.1, depth 3); test predictions."""
    table = multiclass_training_table(spark, data_dir)
    return _multiclass_predictions(_fit_multiclass(table, train.BOOSTING), table)


def train_multiclass_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both families on the proxy cluster: weighted test metrics, the winner saved."""
    table = multiclass_training_table(spark, data_dir)
    results = []
    for family in (train.LOGISTIC, train.BOOSTING):
        model = _fit_multiclass(table, family)
        preds = materialize(_multiclass_predictions(model, table).withColumn("model_name", F.lit(family)))
        ev.confusion_matrix(preds, ["model_name"], F.greatest(F.col("max_label") + 1, F.lit(1))) \
            .write.mode("overwrite").parquet(work_path(spark, data_dir, "multiclass", family, "confusion_matrix"))
        ev.per_class_metrics(preds, ["model_name"]) \
            .write.mode("overwrite").parquet(work_path(spark, data_dir, "multiclass", family, "per_class_metrics"))
        m = ev.weighted_metrics(preds, ["model_name"]).first()
        results.append((family, model, m))
    score = [(-1.0 if r[2]["f1"] is None else float(r[2]["f1"])) for r in results]
    # Highest weighted F1; a tie goes to boosting (listed second).
    winner = max(range(len(results)), key=lambda i: (score[i], i))
    results[winner][1].write().overwrite().save(work_path(spark, data_dir, "models", "multiclass_best"))
    rows = [(fam, float(m["accuracy"]), float(m["precision"]), float(m["recall"]), float(m["f1"]), i == winner)
            for i, (fam, _, m) in enumerate(results)]
    return spark.createDataFrame(rows, "model_name string, accuracy double, precision double, recall double, "
                                       "f1 double, is_best boolean")
