"""Unit cases of the feature, profiling, clustering, split and metric operators
and their documented edge cases, on small rows built here (all values are made up for the tests)."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.functions.timeparse import parse_event_time
from txrisk.operators import cluster, evaluation, features, preprocess, profile, split
from txrisk.operators.silhouette import close_regions, cuts, distance_sums, region_groups, regions_of, silhouettes, view_from

TX = ("transaction_id bigint, customer_id bigint, amount double, event_time timestamp, "
      "product_category string, fraud_result int, ingested_at timestamp")


def ts(text):
    return dt.datetime.fromisoformat(text)


def tx(spark, rows):
    full = []
    for i, r in enumerate(rows):
        cust, amount, when = r[:3]
        cat = r[3] if len(r) > 3 else "airtime"
        full.append((i + 1, cust, amount, ts(when) if when else None, cat, 0, ts("2024-06-01 00:00:00")))
    return spark.createDataFrame(full, TX)


def test_rfm_reference_rows(spark):
    df = tx(spark, [(1, 100.0, "2024-01-01"), (1, 200.0, "2024-01-10"), (2, 50.0, "2024-01-05"),
                    (2, 60.0, "2024-01-15"), (2, 70.0, "2024-01-20")])
    got = {r["customer_id"]: r for r in features.customer_rfm(df).collect()}
    assert got[1]["frequency"] == 2 and got[2]["monetary"] == 180
    assert got[1]["recency"] == 11 and got[2]["recency"] == 1
    assert got[1]["avg_transaction_amount"] == 150 and got[2]["avg_transaction_amount"] == 60
    assert got[1]["std_transaction_amount"] == pytest.approx(70.710678, abs=1e-6)
    assert got[2]["std_transaction_amount"] == pytest.approx(10.0)
    modal = {r["customer_id"]: r for r in features.customer_modal_time(df).collect()}
    assert tuple(modal[1][1:]) == (0, 1, 1, 2024) and tuple(modal[2][1:]) == (0, 5, 1, 2024)


def test_customer_features_take_column_names(spark):
    df = tx(spark, [(1, 100.0, "2024-01-01 05:00:00"), (1, 200.0, "2024-01-10 09:00:00"), (2, None, "2024-01-05"),
                    (2, 60.0, None), (None, 7.0, "2024-01-20")])
    other = df.withColumnsRenamed({"customer_id": "CustomerId", "amount": "Amount", "event_time": "StartTime"})
    names = {"key": "CustomerId", "amount": "Amount", "time": "StartTime"}
    rows = lambda table: sorted(map(tuple, table.collect()))
    assert rows(features.customer_rfm(other, **names)) == rows(features.customer_rfm(df))
    assert rows(features.behaviour_features(other, **names)) == rows(features.behaviour_features(df))
    assert rows(features.customer_modal_time(other, "CustomerId", "StartTime")) == rows(features.customer_modal_time(df))
    assert features.customer_first_row(other, key="CustomerId").columns[0] == "CustomerId"


def test_recency_floors_elapsed_time_and_null_key_sets_snapshot(spark):
    df = tx(spark, [(1, 1.0, "2024-01-01 23:00:00"), (2, 1.0, "2024-01-02 01:00:00"),
                    (3, None, "2024-01-01 00:00:00"), (None, 5.0, "2024-01-02 01:00:00")])
    got = {r["customer_id"]: r for r in features.customer_rfm(df).collect()}
    assert None not in got
    assert got[1]["recency"] == 1 and got[2]["recency"] == 1
    assert (got[3]["monetary"], got[3]["avg_transaction_amount"], got[3]["std_transaction_amount"]) == (0, 0, 0)


def test_modal_hour_counts_distinct_times_and_ties_go_low(spark):
    df = tx(spark, [(1, 1.0, "2024-01-01 09:00:00")] * 3 + [(1, 1.0, "2024-01-02 14:00:00"),
                                                              (1, 1.0, "2024-01-03 14:00:00")]
            + [(2, 1.0, f"2024-01-0{d} {h:02d}:00:00") for d, h in [(1, 9), (2, 9), (3, 3), (4, 3), (5, 5)]])
    got = {r["customer_id"]: r["most_common_hour"] for r in features.customer_modal_time(df).collect()}
    assert got == {1: 14, 2: 3}


def test_first_row_keeps_nulls(spark):
    df = tx(spark, [(1, 1.0, "2024-01-01", None), (1, 1.0, "2024-01-02", "A")])
    row = features.customer_first_row(df).collect()[0]
    assert row["product_category"] is None and row["transaction_id"] == 1


def test_behaviour_counts_night_ratio_and_shifted_logs(spark):
    df = tx(spark, [(1, -100.0, "2024-01-01 00:00:00", "airtime"), (1, 0.0, "2024-01-01 06:59:00", "airtime"),
                    (1, 0.0, "2024-01-01 07:00:00", "financial_services"), (1, 0.0, "2024-01-01 23:00:00", "x"),
                    (2, 0.0, "2024-01-01 12:00:00"), (3, 100.0, "2024-01-01 12:00:00")])
    got = {r["customer_id"]: r for r in features.behaviour_features(df).collect()}
    assert got[1]["night_ratio"] == 0.5
    assert (got[1]["freq_airtime"], got[1]["freq_financial_services"]) == (2, 1)
    assert got[1]["log_monetary"] == pytest.approx(0.693147, abs=1e-6)
    assert got[2]["log_monetary"] == pytest.approx(4.624973, abs=1e-6)
    assert got[3]["log_monetary"] == pytest.approx(5.308268, abs=1e-6)


def test_event_time_parsing(spark):
    rows = [("2024-01-01T10:00:00Z",), (" 2024-01-01 10:00:00 ",), ("2024-02-30T10:00:00Z",), ("N/A",), ("",),
            (None,), ("30/01/2024 10:00",)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(parse_event_time("t")).collect()]
    assert got[0] == got[1] == dt.datetime(2024, 1, 1, 10, 0)
    assert got[2:] == [None] * 5
    monday = spark.createDataFrame([(dt.datetime(2024, 1, 1),)], "t timestamp").select(F.weekday("t")).first()[0]
    assert monday == 0


def test_string_codes_order_and_missing(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(["B", "B", "A", "10", "2", None])], "k int, c string")
    got = {r["k"]: r["c_code"] for r in preprocess.string_codes(df, "k", ["c"]).collect()}
    assert [got[i] for i in range(6)] == [3, 3, 2, 0, 1, 4]
    ref = spark.createDataFrame([(1, "A"), (2, "B"), (3, "A")], "k int, c string")
    assert sorted({r["c_code"] for r in preprocess.string_codes(ref, "k", ["c"]).collect()}) == [0, 1]


def test_median_imputer_and_population_scaler(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0), (None, 5.0)], "x double, c double")
    imputed = preprocess.MedianImputer(inputCols=["x"], outputCols=["x"]).fit(df).transform(df)
    assert imputed.collect()[-1]["x"] == 2.5
    four = df.filter("x is not null")
    scaled = preprocess.PopulationScaler(inputCols=["x", "c"], outputCols=["x", "c"]).fit(four).transform(four)
    xs = [r["x"] for r in scaled.collect()]
    assert xs == pytest.approx([-0.848528, -0.565685, -0.282843, 1.697056], abs=1e-6)
    assert {r["c"] for r in scaled.collect()} == {0.0}


def test_box_stats_cap_histogram_density(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    box = profile.box_stats(df, ["x"]).first()
    assert (box["q1"], box["q3"], box["lower_fence"], box["upper_fence"]) == (1.75, 4.75, -2.75, 9.25)
    assert (box["whisker_low"], box["whisker_high"], box["outliers"]) == (1, 3, 1)
    capped = [r["x"] for r in profile.iqr_cap(df, ["x"]).collect()]
    assert sorted(capped) == [1, 2, 3, 9.25]
    hist = profile.histogram(df, ["x"], bins=3).orderBy("bin").collect()
    assert [(h["lower"], h["count"]) for h in hist] == [(1, 3), (4, 0), (7, 1)] and hist[-1]["upper"] == 10
    desc = profile.describe(df, ["x"]).first()
    assert (desc["p25"], desc["p50"], desc["p75"]) == (1.75, 2.5, 4.75)
    dens = profile.kernel_density(df, ["x"], points=200).orderBy("point").first()
    assert dens["density"] == pytest.approx(0.089457, abs=1e-6)


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (4.0, 3.0)], "a double, b double")
    got = {(r["x"], r["y"]): r["corr"] for r in profile.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "a")] == pytest.approx(1.0) and got[("a", "b")] is None and got[("b", "b")] is None


def test_silhouette_example(spark):
    df = spark.createDataFrame([(1, 0.0, 0), (2, 1.0, 0), (3, 4.0, 1), (4, 6.0, 1)], "k int, x double, g int")
    row = silhouettes(df, "k", ["x"], ["g"], block_size=2).first()
    assert row["silhouette"] == pytest.approx(0.653734, abs=1e-6) and row["groups"] == 2


def test_silhouette_by_regions_equals_all_pairs(spark):
    """Points cut into regions score as by all pairs, though most pairs are never looked at."""
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(c, s, (2000, 3)) for c, s in ((0, 1), (6, 0.5), (-9, 2))] + [np.full((700, 3), 2.5)])
    rows = [(i, *map(float, p), int(p[0] > 3) + 2 * int(p[0] < -4), i % 2) for i, p in enumerate(x)]
    df = spark.createDataFrame(rows, "k int, x double, y double, z double, g int, h int")
    whole, cut = ({r["labeling"]: r for r in silhouettes(df, "k", ["x", "y", "z"], ["g", "h"], one_region=most).collect()}
                  for most in (10_000, 1000))
    for labeling, row in whole.items():
        assert cut[labeling]["silhouette"] == pytest.approx(row["silhouette"], abs=1e-9)
        assert (cut[labeling]["points"], cut[labeling]["groups"]) == (row["points"], row["groups"])


def test_few_regions_are_close():
    """The share of pairs that are worked out one by one falls as points are added (two features alike, one skewed)."""
    share = []
    for n in (100_000, 800_000):
        rng = np.random.default_rng(4)
        x = rng.normal(size=(3, n))
        x = np.array([x[0], rng.exponential(size=n) ** 2 / 4, x[0] + 0.3 * x[2]])
        region = regions_of(x, cuts(x, math.ceil(n / (n / 150) ** (2 / 3)), itertools.count()))
        boxes = np.array([[x[:, region == r].min(axis=1), x[:, region == r].max(axis=1)] for r in range(region.max() + 1)])
        size = np.bincount(region)
        share.append(size @ close_regions(boxes) @ size / n ** 2)
    assert share[1] < 0.6 * share[0]


def test_a_region_looks_at_few_others():
    """Groups stand for what is far away, and a region with outliers all around does not need the points of all others."""
    looks = []
    for n in (20_000, 160_000):
        x = np.random.default_rng(5).normal(size=(2, n))
        x[:, :20] *= 300
        tree = cuts(x, 200, itertools.count())
        region = regions_of(x, tree)
        boxes = np.array([[x[:, region == r].min(axis=1), x[:, region == r].max(axis=1)] for r in range(region.max() + 1)])
        views = [view_from(r, *region_groups(tree, boxes)) for r in range(len(boxes))]
        looks.append(np.mean([sum(map(len, view)) for view in views]) / len(boxes))
        assert max(len(close) for _, _, close in views) < 60 < len(boxes)
    assert looks[1] < 0.4 * looks[0]


def test_silhouette_of_crowded_places_and_outliers(spark):
    rng = np.random.default_rng(6)
    x = np.vstack([rng.normal(size=(2500, 3)), np.full((1200, 3), 0.25), 400 * rng.normal(size=(40, 3))])
    df = spark.createDataFrame([(i, *map(float, p), i % 2, int(p[0] > 1)) for i, p in enumerate(x)],
                               "k int, x double, y double, z double, g int, h int")
    whole, cut = ({r["labeling"]: r["silhouette"] for r in silhouettes(df, "k", ["x", "y", "z"], ["g", "h"], one_region=most).collect()}
                  for most in (10_000, 1000))
    assert cut == pytest.approx(whole, abs=1e-9)


def test_high_risk_cluster_choice(spark):
    df = spark.createDataFrame([(0, 1.0, 1.0), (1, -1.0, 0.0), (2, 0.0, -1.0)], "cluster int, frequency double, monetary double")
    flagged = {r["cluster"]: r["is_high_risk"] for r in cluster.high_risk_flag(df, ["frequency", "monetary"]).collect()}
    assert flagged[0] == 0 and sum(flagged.values()) == 1


def test_stratified_split_sizes_do_not_depend_on_layout(spark):
    rows = [(i, 0 if i < 80 else 1) for i in range(100)]
    df = spark.createDataFrame(rows, "k bigint, y int")
    a = split.stratified_split(df, "k", "y", 42)
    b = split.stratified_split(df.repartition(7).orderBy(F.rand(3)), "k", "y", 42)
    counts = {(r["y"], r["split"]): r["count"] for r in a.groupBy("y", "split").count().collect()}
    assert counts[(0, "test")] == 16 and counts[(1, "test")] == 4
    assert sorted(r["k"] for r in a.filter("split = 'test'").collect()) == \
        sorted(r["k"] for r in b.filter("split = 'test'").collect())
    rs = split.random_split(spark.range(101).withColumnRenamed("id", "k"), "k", 42)
    assert rs.filter("split = 'test'").count() == 21


def test_metrics_example(spark):
    rows = [(1, 1, 0.9), (1, 0, 0.4), (0, 0, 0.4), (0, 0, 0.1), (0, 1, 0.6), (0, 0, 0.5)]
    df = spark.createDataFrame(rows, "actual int, predicted int, probability double").withColumn("g", F.lit(1))
    m = evaluation.binary_metrics(df, ["g"]).first()
    assert m["accuracy"] == pytest.approx(0.666667, abs=1e-6)
    assert (m["precision"], m["recall"], m["f1"]) == (0.5, 0.5, 0.5)
    assert evaluation.weighted_metrics(df, ["g"]).first()["f1"] == pytest.approx(0.666667, abs=1e-6)
    assert evaluation.roc_auc(df, ["g"]).first()["auc"] == pytest.approx(0.6875)


def test_kmeans_fixed_point(spark):
    rows = [(i, float(c * 10 + (i % 7) * 0.1), float(c * -5 + (i % 3) * 0.2)) for i in range(90) for c in [i % 3]]
    df = spark.createDataFrame(rows, "k int, a double, b double")
    clustered, centres = cluster.kmeans_fixed_point(df, "k", ["a", "b"], 3)
    pts = clustered.collect()
    assert len({p["cluster"] for p in pts}) == 3
    for p in pts:
        d = [math.dist((p["a"], p["b"]), c) for c in centres]
        assert d[p["cluster"]] <= min(d) * (1 + 1e-9) + 1e-12


def test_quantiles_equal_the_built_in_function(spark, sf001):
    from txrisk.operators.quantiles import exact_quantiles, long_values
    from txrisk.sources import tables

    values = long_values(tables.transactions(spark, sf001), ["amount", "value"])
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    built_in = values.groupBy("column_name").agg(F.percentile("x", F.array(*map(F.lit, probs))).alias("v")).collect()
    want = {(r["column_name"], q): v for r in built_in for q, v in zip(probs, r["v"])}
    for buckets in (16, 256):
        got = {(r[0], r[1]): r[2] for r in exact_quantiles(values, probs, buckets).collect()}
        assert want.keys() == got.keys() and len(got) == 14
        for k, v in want.items():
            assert got[k] == pytest.approx(v, rel=1e-12, abs=1e-9), k


def test_headed_csv_tokens_and_quotes(spark, scratch):
    from txrisk.sources.csv_io import read_headed_csv

    path = f"{scratch}/in.csv"
    with open(path, "w") as fh:  # made-up file with a doubled quote, NA and an empty field
        fh.write('name,amount,count\n"x ""y"", z",NA,3\nplain,2.5,\n')
    rows = read_headed_csv(spark, path).orderBy("name").collect()
    assert [r["name"] for r in rows] == ["plain", 'x "y", z']
    assert rows[1]["amount"] is None and rows[0]["amount"] == 2.5 and rows[0]["count"] is None
    schema = dict((f.name, f.dataType.simpleString()) for f in read_headed_csv(spark, path).schema.fields)
    assert schema == {"name": "string", "amount": "double", "count": "bigint"}


def test_explicit_risk_map_and_constant_fill(spark):
    df = spark.createDataFrame([(0, None), (1, "a"), (7, None)], "cluster int, c string")
    named = {r["cluster"]: r["risk_level"] for r in cluster.risk_levels(df, mapping={0: "Low", 1: "High"}).collect()}
    assert named == {0: "Low", 1: "High", 7: None}
    assert [r["c"] for r in profile.constant_impute(df, ["c"]).orderBy("cluster").collect()] == ["missing", "a", "missing"]


def test_string_coder_persists_and_rejects_unseen(spark, scratch):
    from pyspark.ml import PipelineModel, Pipeline

    df = spark.createDataFrame([(i, v) for i, v in enumerate(["B", "B", "A", "10", "2", None])], "k int, c string")
    model = Pipeline(stages=[preprocess.StringCoder(inputCols=["c"], outputCols=["c_code"])]).fit(df)
    model.write().overwrite().save(f"{scratch}/coder")
    again = PipelineModel.load(f"{scratch}/coder")
    assert [r["c_code"] for r in again.transform(df).orderBy("k").collect()] == [3, 3, 2, 0, 1, 4]
    with pytest.raises(Exception):
        again.transform(spark.createDataFrame([(9, "Z")], "k int, c string")).collect()


@pytest.mark.parametrize("spread", [0.0, 1e-9, 1.0])
def test_distance_sums_keep_their_digits_for_close_points(spread):
    rng = np.random.default_rng(3)
    points = 1000 + spread * rng.normal(size=(3, 1500))
    points[:, ::7] -= 5000
    left, right = points[:, :700], points[:, 700:]
    groups = np.arange(700) // 400, np.arange(800) // 500
    found = distance_sums(left, groups[0], right, groups[1], 2)
    plain = np.sqrt(((left[:, :, None] - right[:, None, :]) ** 2).sum(axis=0))
    for g in range(2):
        np.testing.assert_allclose(found[0][g], plain[:, groups[1] == g].sum(axis=1), rtol=1e-12)
        np.testing.assert_allclose(found[1][g], plain[groups[0] == g].sum(axis=0), rtol=1e-12)


def test_squared_silhouette_example(spark):
    df = spark.createDataFrame([(1, 0.0, 0), (2, 1.0, 0), (3, 4.0, 1), (4, 6.0, 1)], "k int, x double, g int")
    from txrisk.operators.silhouette import squared_silhouette
    assert squared_silhouette(df, ["x"], "g") == pytest.approx(0.862892, abs=1e-6)


def test_column_roles_from_schema():
    from pyspark.sql import types as T

    from txrisk.operators.roles import categorical_columns, numeric_columns

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("when", T.StringType()),
                           T.StructField("cat", T.StringType()), T.StructField("x", T.DoubleType())])
    assert categorical_columns(schema, "id", "when") == ["cat"]
    assert numeric_columns(schema, "id") == ["x"]


def test_constant_column_histogram_and_density(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,), (None,)], "x double")
    hist = profile.histogram(df, ["x"], bins=50).orderBy("bin").collect()
    assert len(hist) == 50 and sum(h["count"] for h in hist) == 3
    assert hist[0]["lower"] == 4.5 and hist[-1]["upper"] == pytest.approx(5.5)
    assert [h["bin"] for h in hist if h["count"]] == [26]
    assert profile.kernel_density(df, ["x"]).count() == 0


def test_duplicate_report_sees_moved_nulls(spark):
    from txrisk.operators.transactions import duplicate_report

    # Made-up deliveries: id 1 repeats identically, id 2 swaps which column is NULL.
    t1, t2 = ts("2024-06-01 00:00:00"), ts("2024-06-02 00:00:00")
    rows = [(1, "a", None, t1), (1, "a", None, t1), (2, "x", None, t1), (2, None, "x", t2), (3, "z", "z", t1)]
    df = spark.createDataFrame(rows, "transaction_id bigint, c1 string, c2 string, ingested_at timestamp")
    got = {r["transaction_id"]: r for r in duplicate_report(df).collect()}
    assert set(got) == {1, 2}
    assert (got[1]["stored_rows"], got[1]["versions"], got[1]["changed"]) == (2, 1, False)
    assert (got[2]["stored_rows"], got[2]["versions"], got[2]["changed"]) == (2, 2, True)


def test_auc_of_scores_crowded_near_zero(spark):
    scores = [(1, i % 3 == 0, (i * 37 % 2000) / 1e7) for i in range(2000)] + [(1, True, 0.9), (1, False, 0.9), (1, True, 1.0)]
    df = spark.createDataFrame([(g, int(a), p) for g, a, p in scores], "g int, actual int, probability double")
    hits, misses = ([p for _, a, p in scores if bool(a) == want] for want in (True, False))
    wins = sum((h > m) + 0.5 * (h == m) for h in hits for m in misses)
    assert evaluation.roc_auc(df, ["g"]).first()["auc"] == pytest.approx(wins / (len(hits) * len(misses)), abs=1e-12)


def test_a_distance_counts_for_both_of_its_points():
    import numpy as np

    from txrisk.operators.silhouette import distance_sums

    rng = np.random.default_rng(1)
    left, right = rng.normal(size=(3, 150)), rng.normal(size=(3, 2100))
    of_left, of_right = np.sort(rng.integers(0, 3, 150)), np.sort(rng.integers(0, 2, 2100))
    every = np.sqrt(((left[:, :, None] - right[:, None, :]) ** 2).sum(axis=0))
    to_right, to_left = distance_sums(left, of_left, right, of_right, 3)
    assert np.allclose(to_right, [every[:, of_right == g].sum(axis=1) for g in range(3)])
    assert np.allclose(to_left, [every[of_left == g].sum(axis=0) for g in range(3)])
