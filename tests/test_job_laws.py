"""Jobs without reference SQL, checked against their laws or a brute force at sf0.01."""

import math

import numpy as np
import pytest

from txrisk.plans import labels, profiling
from txrisk.sources import tables


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return tables.transactions(spark, sf001).toPandas()


def test_distinct_estimates_within_five_percent(spark, sf001):
    exact = {r["column_name"]: r["distinct_values"] for r in profiling.distinct_counts(spark, sf001).collect()}
    est = {r["column_name"]: r["distinct_estimate"] for r in profiling.approx_distinct_counts(spark, sf001).collect()}
    assert exact.keys() == est.keys()
    for c, n in exact.items():
        assert abs(est[c] - n) <= 0.05 * n, (c, est[c], n)


def test_approximate_quantiles_rank_bound(spark, sf001, raw):
    got = profiling.approx_amount_quantiles(spark, sf001).collect()
    assert len(got) == 14
    for name in ("amount", "value"):
        ordered = [r["value"] for r in sorted((r for r in got if r["column_name"] == name), key=lambda r: r["quantile"])]
        assert ordered == sorted(ordered)
    for r in got:
        v = raw[r["column_name"]].dropna().astype(float).to_numpy()
        n, q, x = len(v), r["quantile"], r["value"]
        assert x in set(v)
        assert (v <= x).sum() >= math.ceil((q - 0.001) * n - 1e-9)
        assert (v >= x).sum() >= math.ceil((1 - q - 0.001) * n - 1e-9)


def test_density_matches_brute_force(spark, sf001, raw):
    got = profiling.amount_density(spark, sf001).toPandas()
    for name in ["amount", "value"]:
        v = raw[name].dropna().astype(float).to_numpy()
        n, s = len(v), v.std(ddof=1)
        h = s * n ** -0.2
        xs = v.min() + np.arange(200) * (v.max() - v.min()) / 199
        dens = np.exp(-0.5 * ((xs[:, None] - v[None, :]) / h) ** 2).sum(1) / (n * h * math.sqrt(2 * math.pi))
        mine = got[got.column_name == name].sort_values("point")
        assert np.allclose(mine["x"], xs, rtol=1e-12)
        assert np.allclose(mine["density"], dens, rtol=1e-9, atol=1e-300)
        assert np.allclose(mine["scaled_count"], dens * n * (v.max() - v.min()) / 50, rtol=1e-9, atol=1e-300)


def test_split_jobs_have_exact_sizes(spark, sf001):
    rs = labels.random_split(spark, sf001).toPandas()
    assert (rs.split == "test").sum() == math.ceil(0.2 * len(rs) - 1e-9)
    ss = labels.stratified_split(spark, sf001).toPandas()
    n_test = math.ceil(0.2 * len(ss) - 1e-9)
    per = ss[ss.split == "test"].groupby("class").size().to_dict()
    assert sum(per.values()) == n_test
    for c, k in ss.groupby("class").size().items():
        assert abs(per.get(c, 0) - n_test * k / len(ss)) < 1
