"""Late files, hostile lines and bodies, degenerate clusters and repeated publishing."""

import os

import pytest
from pyspark.sql import functions as F

from txrisk.operators.cluster import kmeans_fixed_point
from txrisk.operators.materialize import current_run, publish
from txrisk.operators.transactions import clean_transactions
from txrisk.plans import customers
from txrisk.sources import requests


def _land(frame, folder, name, scratch):
    part = os.path.join(scratch, name)
    frame.coalesce(1).write.parquet(part)
    for f in os.listdir(part):
        if f.endswith(".parquet"):
            os.link(os.path.join(part, f), os.path.join(folder, f"{name}-{f}"))


def test_only_one_json_object_is_a_request(spark):
    good = "{" + ", ".join(f'"{k}": 1' for k in requests.REQUEST_KEYS) + "}"
    bodies = [good, good.replace('"', "'"), good + " x", f"{good},{good}", f"[{good}]", "", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id long, body string")
    reasons = {r["request_id"]: r["reason"] for r in requests.parse_bodies(rows).collect()}
    assert reasons == {0: None, 1: "malformed_json", 2: "malformed_json", 3: "malformed_json", 4: "malformed_json",
                       5: "malformed_json", 6: "null_body"}


@pytest.mark.parametrize("values", [[(0.0, 0.0), (1.0, 1.0)], [(2.0, 2.0)]])
def test_no_cluster_is_empty_with_few_distinct_points(spark, values):
    rows = [(i, *values[i % len(values)]) for i in range(40)]
    got, centres = kmeans_fixed_point(spark.createDataFrame(rows, "k long, a double, b double"), "k", ["a", "b"], 3)
    assert {r["cluster"] for r in got.select("cluster").distinct().collect()} == {0, 1, 2}
    assert all(centres[r["cluster"]] == [r["a"], r["b"]] for r in got.collect())


def test_earlier_results_stay_readable(spark, scratch):
    path = os.path.join(scratch, "table")
    first = publish(spark.range(3), path)
    publish(spark.range(5), path)
    assert first.count() == 3 and current_run(spark, path).count() == 5
    with pytest.raises(Exception):
        publish(spark.range(2).select(F.raise_error(F.lit("stop")).cast("int").alias("id")), path)
    assert current_run(spark, path).count() == 5
