"""Jobs over a transactions table without rows."""

import os

import pytest

from txrisk.operators.silhouette import silhouettes
from txrisk.plans import labels


@pytest.fixture(scope="module")
def no_transactions(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    full = spark.read.parquet(os.path.join(data_root, "sf0.001", "transactions.parquet"))
    full.limit(0).coalesce(1).write.parquet(os.path.join(folder, "transactions.parquet"))
    return folder


@pytest.mark.parametrize("job", [
    labels.customer_feature_matrix, labels.kmeans_rfm_clusters, labels.customer_risk_labels, labels.stratified_split,
    labels.random_split, labels.proxy_risk_levels, labels.cluster_profile, labels.proxy_label_backtest])
def test_no_transactions_give_no_rows(spark, no_transactions, job):
    assert job(spark, no_transactions).collect() == []


def test_silhouette_of_no_customers_is_null(spark, no_transactions):
    assert [tuple(r) for r in labels.silhouette_fraud_split(spark, no_transactions).collect()] == [(None, 0, 0)]


def test_blocks_of_any_size_give_the_same_silhouette(spark):
    points = spark.range(3_000).selectExpr("id", "(id * 37) % 101 AS x", "(id * 17) % 89 AS y", "id % 3 AS g", "id % 2 AS h")
    score = lambda **size: {r["labeling"]: r["silhouette"] for r in silhouettes(points, "id", ["x", "y"], ["g", "h"], **size).collect()}
    assert score() == pytest.approx(score(block_size=500), abs=1e-9)
