"""Training, storing and reloading models on a small separable table, made up for the tests."""

import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from txrisk.operators import evaluation, train
from txrisk.operators.features import SCORING_FEATURES, customer_modal_time, customer_rfm
from txrisk.plans import models

GRIDS = {train.LOGISTIC: [{"C": 1.0}], train.BOOSTING: [{"n_estimators": 3, "learning_rate": 0.5, "max_depth": 2}]}


@pytest.fixture(scope="module")
def customers(spark):
    """Customers of high risk spend little; the other features are noise."""
    rng = random.Random(5)
    rows = []
    for i in range(120):
        risky = i % 3 == 0
        values = [rng.random() for _ in SCORING_FEATURES]
        values[2] = float(rng.randrange(2) if risky else rng.randrange(20, 22))
        rows.append((i, *values, float(risky), "test" if i % 5 == 0 else "train"))
    names = ", ".join(f"{c} double" for c in SCORING_FEATURES)
    return spark.createDataFrame(rows, f"customer_id long, {names}, is_high_risk double, split string").coalesce(1)


def test_ties_go_to_the_first_family():
    assert models.best_binary([0.5, 0.5]) == 0 and models.best_binary([0.0, 0.0]) == 0 and models.best_binary([0.4, 0.5]) == 1


def test_multiclass_models_find_the_rule(spark):
    rows = [(i, *[float(i % 3 * 5 + (i * 7 % 4) / 10)] * len(models.MULTICLASS_FEATURES), float(i % 3),
             "test" if i % 5 == 0 else "train") for i in range(90)]
    names = ", ".join(f"{c} double" for c in models.MULTICLASS_FEATURES)
    table = spark.createDataFrame(rows, f"customer_id long, {names}, risk_cluster double, split string").coalesce(1)
    for family, params in ((train.LOGISTIC, None), (train.BOOSTING, {"n_estimators": 2, "learning_rate": 0.5, "max_depth": 2})):
        model = models._fit_multiclass(table, family, params)
        preds = models._multiclass_predictions(model, table)
        assert preds.count() == 18 and preds.where("actual != predicted").isEmpty()
        assert evaluation.weighted_metrics(preds.withColumn("m", F.lit(1)), ["m"]).first()["f1"] == 1.0


def test_search_takes_the_earlier_of_equal_candidates(customers):
    folds = customers.where("split = 'train'").withColumn("fold", (F.col("customer_id") / 3).cast("int") % 3)
    rows = train.grid_search(folds, SCORING_FEATURES, "is_high_risk", "fold", {train.LOGISTIC: [{"C": 10.0}, {"C": 10.0}]})
    assert [r["best"] for r in rows] == [True, False] and rows[0]["mean_f1"] == rows[1]["mean_f1"] > 0.9


def test_changes_of_the_risk_flag(spark):
    scores = lambda rows: spark.createDataFrame(rows, "customer_id long, risk_probability double, is_high_risk int")
    rows = models.compare_scores(scores([(1, .2, 0), (2, .9, 1), (3, .1, 0), (4, .1, 0)]), scores([(1, .7, 1), (2, .3, 0), (3, .2, 0), (5, .6, 1)]))
    assert {r["customer_id"]: r["change"] for r in rows.collect()} == {1: "raised", 2: "cleared", 3: "same", 4: "gone", 5: "new"}


def test_candidates_that_differ_in_rounds_share_a_fit(spark):
    fits = train.shared_fits({train.LOGISTIC: train.LOGISTIC_GRID, train.BOOSTING: train.BOOSTING_GRID})
    assert len(fits) == 8 and sorted(i for family, _, served in fits for i in served if family == train.BOOSTING) == list(range(8))
    rows = spark.range(300).select(
        (F.rand(1) * 4).alias("a"), (F.rand(2) * 4).alias("b"), F.rand(3).alias("noise")).withColumn(
        "y", (F.col("a") * F.col("b") + F.col("noise") > 4).cast("double"))
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows).localCheckpoint()
    fit = lambda rounds: train.make_classifier(train.BOOSTING, {"n_estimators": rounds, "learning_rate": 0.3, "max_depth": 2}, "y").fit(rows)
    got = train.after_rounds(fit(6), rows, 3, ["a", "b"]).orderBy("a", "b").collect()
    want = train.binary_predictions(fit(3), rows, ["a", "b"]).select("a", "b", "predicted").orderBy("a", "b").collect()
    assert got == want and {r["predicted"] for r in got} == {0, 1}


def test_a_search_gives_each_fit_few_large_partitions(spark):
    customers = spark.range(120_000).select(F.col("id").alias("customer_id"), (F.col("id") % 3 == 0).cast("double").alias("is_high_risk"),
                                            F.when(F.col("id") % 5 == 0, "test").otherwise("train").alias("split"))
    rows = models.search_rows(customers)
    assert rows.rdd.getNumPartitions() == 1
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    assert sizes.keys() == {0, 1, 2} and sum(sizes.values()) == 96_000 and max(sizes.values()) - min(sizes.values()) <= 2
