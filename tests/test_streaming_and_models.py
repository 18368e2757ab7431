"""Streaming restarts, model persistence and plan shape."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Window
from pyspark.sql import functions as F

from txrisk.operators import train
from txrisk.operators.transactions import clean_transactions
from txrisk.plans import customers, labels


def _write_parts(spark, df, folder, n):
    """Split rows into n files by arrival order, as landing files would."""
    ranked = df.withColumn("_part", F.ntile(n).over(Window.orderBy("ingested_at", "transaction_id")))
    paths = []
    for i in range(1, n + 1):
        p = os.path.join(folder, f"part{i}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_first_rows_are_worked_out_once(spark, sf0001):
    """Coding reads the first rows twice, so they are written before."""
    raw = labels.customer_raw_features(spark, sf0001)
    assert "min_by" not in raw._jdf.queryExecution().executedPlan().toString()


def test_pipeline_with_own_preprocessing_reloads(spark, scratch):
    rows = [(i, float(i % 10) if i % 13 else None, float((i * 7) % 11), 1.0 if i % 10 > 5 else 0.0) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, a double, b double, y double")
    model = train.classifier_pipeline(["a", "b"], train.make_classifier(train.LOGISTIC, {"C": 1.0}, "y")).fit(df)
    path = os.path.join(scratch, "model")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path)
    p1 = {r["k"]: r["probability"] for r in train.binary_predictions(model, df, ["k"]).collect()}
    p2 = {r["k"]: r["probability"] for r in train.binary_predictions(again, df, ["k"]).collect()}
    assert p1 == p2 and all(0 <= v <= 1 for v in p1.values())
    acc = train.binary_predictions(model, df, ["k", F.col("y").cast("int").alias("actual")]) \
        .select(F.avg((F.col("actual") == F.col("predicted")).cast("double"))).first()[0]
    assert acc >= 0.6


@pytest.mark.parametrize("name", ["customer_rfm", "customer_modal_time", "behaviour_features"])
def test_feature_plans_stay_on_the_jvm(spark, sf0001, name):
    plan = getattr(customers, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_stream_scoring_scores_each_request_once_across_restarts(spark, scratch):
    """Made-up requests in two landed files: the second file repeats some
    request ids (retries and re-deliveries) and adds new ones."""
    import datetime as dt
    import json

    from txrisk.operators.features import SCORING_FEATURES
    from txrisk.plans.models import score_features
    from txrisk.sources import requests as req
    from txrisk.sources.tables import SCORE_REQUESTS_SCHEMA
    from txrisk.streaming import scoring

    keys = req.REQUEST_KEYS
    train_rows = [(i, *[float((i * (j + 3)) % 17) for j in range(9)], float(i % 2)) for i in range(120)]
    table = spark.createDataFrame(train_rows, ["k", *SCORING_FEATURES, "y"])
    model = train.classifier_pipeline(SCORING_FEATURES, train.make_classifier(train.LOGISTIC, {"C": 1.0}, "y")).fit(table)

    def body(i):
        return json.dumps({k: (i * (j + 1)) % 13 for j, k in enumerate(keys)})

    t0 = dt.datetime(2024, 6, 1)
    first = [(i, t0 + dt.timedelta(minutes=i), 100 + i, body(i)) for i in range(10)] + [(10, t0, 110, "{bad")]
    second = [(3, t0 + dt.timedelta(hours=2), 103, body(3)), (4, t0 + dt.timedelta(minutes=4), 104, body(4))] + \
        [(i, t0 + dt.timedelta(hours=3, minutes=i), 100 + i, body(i)) for i in range(11, 15)]
    source = os.path.join(scratch, "requests")
    os.makedirs(source)
    work = os.path.join(scratch, "scoring")
    for n, rows in enumerate([first, second]):
        out = os.path.join(scratch, f"r{n}")
        spark.createDataFrame(rows, SCORE_REQUESTS_SCHEMA).coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            if f.endswith(".parquet"):
                os.link(os.path.join(out, f), os.path.join(source, f"r{n}-{f}"))
        scoring.start_scoring(spark, source, work, model, score_features).awaitTermination()
    got = scoring.read_scores(spark, work).toPandas()
    assert sorted(got["request_id"]) == [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 12, 13, 14]
    everything = spark.createDataFrame(first + second, SCORE_REQUESTS_SCHEMA)
    batch = score_features(model, req.valid_requests(req.parse_bodies(req.first_received(everything))),
                           ["request_id", "customer_id"]).toPandas()
    merged = got.merge(batch, on="request_id", suffixes=("", "_batch"))
    assert len(merged) == 14 and (merged["risk_probability"] - merged["risk_probability_batch"]).abs().max() < 1e-12
    assert sorted(scoring.read_quarantine(spark, work).toPandas()["request_id"]) == [10]


@pytest.mark.parametrize("module,name", [
    ("customers", "clean_transactions"), ("customers", "customer_first_row"), ("customers", "behaviour_features"),
    ("profiling", "describe_amounts"), ("profiling", "category_value_counts"), ("profiling", "correlation_matrix"),
    ("profiling", "duplicate_transactions_report"),
    ("requests", "parse_score_requests"), ("evaluation", "roc_auc"),
])
def test_no_window_without_partition_over_rows(spark, sf0001, module, name):
    """Windows must carry a partition key: an unpartitioned window would pull
    every row into one task."""
    import importlib
    import json

    fn = getattr(importlib.import_module(f"txrisk.plans.{module}"), name)
    qe = fn(spark, sf0001)._jdf.queryExecution()
    nodes = json.loads(qe.sparkPlan().toJSON())
    windows = [n for n in nodes if n.get("class", "").endswith("WindowExec")]
    assert all(len(n.get("partitionSpec", [])) > 0 for n in windows)
    plan = qe.executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_window_check_sees_an_unpartitioned_window(spark, sf0001):
    """The five-row preview numbers its rows with an unpartitioned window (on
    five rows only); the plan inspection above must be able to see that."""
    import json

    from txrisk.plans import profiling

    nodes = json.loads(profiling.transactions_preview(spark, sf0001)._jdf.queryExecution().sparkPlan().toJSON())
    assert [len(n.get("partitionSpec", [])) for n in nodes if n.get("class", "").endswith("WindowExec")] == [0]


def test_stream_quarantine_settles_on_the_earliest_row(spark, scratch):
    """Made-up requests: the earliest row of an id decides, for any batch boundaries and over a restart."""
    import datetime as dt

    from txrisk.sources import requests as req
    from txrisk.sources.tables import SCORE_REQUESTS_SCHEMA
    from txrisk.streaming import scoring

    good = "{" + ", ".join(f'"{k}": 1' for k in req.REQUEST_KEYS) + "}"
    at = lambda minute: dt.datetime(2024, 6, 1, 0, minute)
    rows = [(1, at(2), 11, good), (1, at(1), 11, "{bad"), (2, at(2), 12, None), (2, at(1), 12, good), (3, at(3), None, "{}"),
            (1, at(5), 11, good), (2, at(6), 12, "{bad"), (3, at(7), None, good), (4, at(8), 14, None)]
    results = []
    for name, batches in (("one", [rows]), ("two", [rows[:5], rows[5:]]), ("restart", [rows[:5], rows[5:7], rows[7:]])):
        source, work = f"{scratch}/{name}/in", f"{scratch}/{name}/work"
        for i, own in enumerate(batches):
            spark.createDataFrame(own, SCORE_REQUESTS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
            if name == "restart" or i == len(batches) - 1:
                scoring.start_validation(spark, source, work, max_files_per_trigger=1).awaitTermination()
        results.append(sorted((r["request_id"], r["received_at"], r["customer_id"], r["body"], r["reason"])
                              for r in scoring.read_quarantine(spark, work).collect()))
    assert results[0] == results[1] == results[2] == [
        (1, at(1), 11, "{bad", "malformed_json"), (3, at(3), None, "{}", "invalid_field:Recency"), (4, at(8), 14, None, "null_body")]
