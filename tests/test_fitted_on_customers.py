"""Jobs that apply fitted state to customers: preparation, CSV labels, scorecard and drift."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from txrisk.operators import drift
from txrisk.plans import labels, preparation
from txrisk.sources.csv_io import read_headed_csv, write_csv

TEXTS = labels.CODED_COLUMNS


def customer_rows(spark, rows):
    """Customers of (id, value of all numbers, category text); the last number never varies."""
    numbers = labels.features.SCORING_FEATURES
    made = [(i, *[x] * (len(numbers) - 1), 2024.0, *[t] * len(TEXTS)) for i, x, t in rows]
    return spark.createDataFrame(made, ", ".join(
        ["customer_id long", *[f"{c} double" for c in numbers], *[f"{c} string" for c in TEXTS]]))


def test_preparation_keeps_what_was_fitted(spark, scratch):
    old = customer_rows(spark, [(1, 1.0, "b"), (2, 2.0, "a"), (3, 6.0, None), (4, None, "a")])
    preparation.fit_preparation(old).write().save(f"{scratch}/fit")
    model = PipelineModel.load(f"{scratch}/fit")
    new = customer_rows(spark, [(10, None, "b"), (11, 4.0, None), (12, 3.0, "unknown"), (13, 2.0, "B")]).withColumn(
        "most_common_year", F.when(F.col("customer_id") == 11, 2026.0).otherwise(2024.0))
    prepared, unseen = preparation.prepare(model, new)
    rows = {r["customer_id"]: r for r in prepared.collect()}
    values = np.array([1.0, 2.0, 6.0, 2.0])  # the median fills the gap
    codes = np.array([1.0, 0.0, 2.0, 0.0])  # a, b, nan
    scaled = lambda x, of: pytest.approx((x - of.mean()) / of.std())
    assert set(rows) == {10, 11}
    assert rows[10]["recency"] == scaled(2.0, values) and rows[11]["recency"] == scaled(4.0, values)
    assert rows[10]["channel_id_code"] == scaled(1.0, codes) and rows[11]["channel_id_code"] == scaled(2.0, codes)
    assert rows[10]["most_common_year"] == 0 and rows[11]["most_common_year"] == 2
    assert {tuple(r) for r in unseen.collect()} == {(i, c, t) for i, t in ((12, "unknown"), (13, "B")) for c in TEXTS}
    alone, _ = preparation.prepare(model, new.where("customer_id = 11"))
    assert alone.first() == rows[11]


@pytest.fixture(scope="module")
def sales(spark):
    """Made-up sales with nulls, odd texts and more than one row per buyer."""
    rng = random.Random(2)
    rows = []
    for i in range(200):
        buyer = None if i % 50 == 0 else rng.randrange(30)
        text = rng.choice(["x", " y ", 'q"uote', "a,b", "line\nbreak", None])
        rows.append((i, buyer, text, round(rng.uniform(0, 99), 2) if i % 9 else None,
                     dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rng.randrange(10**7)) if i % 7 else None))
    return spark.createDataFrame(rows, "sale long, buyer long, `shop.name` string, paid double, `when` timestamp")


def test_csv_labels_follow_names_and_types_only(spark, sales, scratch):
    write_csv(sales.repartition(3), f"{scratch}/many")
    write_csv(sales.coalesce(1).toDF("recency", "frequency", "amount", "text0", "event_time"), f"{scratch}/one")
    first = labels.label_customers_csv(spark, f"{scratch}/many", "buyer", "paid", "when", f"{scratch}/out")
    second = labels.label_customers_csv(spark, f"{scratch}/one", "frequency", "text0", "event_time", f"{scratch}/out2")
    direct = labels.label_rows(sales, "buyer", "paid", "when")
    assert first.columns == ["buyer", *labels.features.SCORING_FEATURES, "shop.name_code", "is_high_risk"]
    a, b, c = (sorted(map(tuple, x.collect())) for x in (first, second, direct))
    assert len(a) == sales.select("buyer").dropna().distinct().count()
    for x, y, z in zip(a, b, c):
        assert x == pytest.approx(y) and x == pytest.approx(z)
    assert 0 < sum(x[-1] for x in a) < len(a)
    assert spark.read.options(header=True).csv(f"{scratch}/out").count() == len(a)


def test_types_are_found_in_the_text(spark, scratch):
    rows = [("1", "1.5", "2024-01-02", "2024", "1d", None), ("-20", "2", "2024-01-02T03:04:05Z", "x", "2", None), (None, "1e3", None, "", "3", None)]
    write_csv(spark.createDataFrame(rows, "a string, b string, c string, d string, `e.f` string, g string"), f"{scratch}/t")
    made = read_headed_csv(spark, f"{scratch}/t")
    assert [t for _, t in made.dtypes] == ["bigint", "double", "timestamp", "string", "string", "string"]
    assert made.where("d = ''").isEmpty()


def plain_stability(base, new):
    if not base or not new:
        return None
    n = len(base)
    band = lambda x: min(9, 10 * sum(b < x for b in base) // n)
    p, q = ([sum(band(x) == k for x in side) for k in range(10)] for side in (base, new))
    return sum((max(b, 0.5) / len(new) - max(a, 0.5) / n) * math.log((max(b, 0.5) / len(new)) / (max(a, 0.5) / n))
               for a, b in zip(p, q) if a or b)


def test_drift_equals_plain_ranks(spark):
    rng = random.Random(4)
    sides = {"ties": ([1.0] * 30 + [2.0] * 5 + [3.0] * 2, [0.0, 1.0, 2.0, 2.0, 9.0]), "few": ([5.0, 1.0, None], [5.0, 6.0]),
             "many": ([rng.gauss(0, 1) for _ in range(333)], [rng.gauss(1, 1) for _ in range(50)]),
             "same": ([4.0, 5.0], [4.0, 5.0]), "none": ([None], [1.0]), "gone": ([1.0], [None])}
    table = lambda side: spark.createDataFrame(
        [tuple(own[i] if i < len(own) else None for own in (s[side] for s in sides.values())) for i in range(333)],
        ", ".join(f"{c} double" for c in sides))
    found = {r["column_name"]: r for r in drift.population_stability(table(0), table(1), list(sides)).collect()}
    for name, own in sides.items():
        base, new = ([x for x in s if x is not None] for s in own)
        expected = plain_stability(base, new)
        assert found[name]["psi"] == (None if expected is None else pytest.approx(expected)), name
        assert found[name]["baseline_mean"] == (pytest.approx(sum(base) / len(base)) if base else None)
        assert found[name]["current_mean"] == (pytest.approx(sum(new) / len(new)) if new else None)
