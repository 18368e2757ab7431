"""Calibrated probabilities against the min-max formula of isotonic regression, and their laws."""

import random
from fractions import Fraction

import pytest

from txrisk.operators.calibration import calibration_curve
from txrisk.plans import evaluation

SCHEMA = "run_id long, probability double, actual int"


def by_force(rows):
    """The largest, over all starts, of the smallest mean over all ends around each probability."""
    scores = sorted({p for p, _ in rows})
    own = [[a == 1 for p, a in rows if p == s] for s in scores]
    hits, sizes = [0], [0]
    for x in own:
        hits.append(hits[-1] + sum(x))
        sizes.append(sizes[-1] + len(x))
    mean = lambda a, b: Fraction(hits[b] - hits[a], sizes[b] - sizes[a])
    return {s: float(max(min(mean(a, b) for b in range(i + 1, len(scores) + 1)) for a in range(i + 1)))
            for i, s in enumerate(scores)}


def test_curve_equals_brute_force(spark):
    rng = random.Random(4)
    runs = {1: [(0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1)], 2: [(0.5, 1), (0.1, 1)], 3: [(i / 60, i % 2) for i in range(60)],
            4: [(1 - i / 50, int(i > 25)) for i in range(50)]}
    runs |= {n: [(p := rng.randrange(80) / 80, int(rng.random() < p ** n) * rng.choice([1, 1, 2])) for _ in range(300)] for n in (5, 6)}
    rows = [(run, p, a) for run, pairs in runs.items() for p, a in pairs] + [(1, None, 1), (9, None, 0)]
    got = {}
    for r in calibration_curve(spark.createDataFrame(rows, SCHEMA), ["run_id"]).collect():
        got.setdefault(r["run_id"], {})[r["probability"]] = r["calibrated"]
    assert got.keys() == runs.keys()
    assert [got[1][p] for p in (0.2, 0.4, 0.6, 0.8)] == [0, 0.5, 0.5, 1]
    for run, pairs in runs.items():
        assert got[run] == pytest.approx(by_force(pairs), abs=1e-12)
    assert calibration_curve(spark.createDataFrame([], SCHEMA), ["run_id"]).count() == 0


def test_stored_runs_keep_their_mean_and_never_fall(spark, sf001):
    runs = {}
    for r in evaluation.calibrate_probabilities(spark, sf001).collect():
        runs.setdefault(r["run_id"], []).append(r)
    assert runs
    for rows in runs.values():
        rows.sort(key=lambda r: r["probability"])
        rates = [r["calibrated"] for r in rows]
        assert rates == sorted(rates) and 0 <= rates[0] and rates[-1] <= 1
        total = lambda name: sum(r[name] * r["customers"] for r in rows)
        assert total("calibrated") == pytest.approx(total("observed_rate"))
