"""Centroid clustering against plain distances to all centroids."""

import hashlib

import numpy as np

from txrisk.llm import clustering


def test_tree_finds_the_nearest_and_the_smaller_number_on_ties():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 17, 40):
        for spread in (2, 300):
            centroids = rng.integers(-spread, spread, (size, 3))
            vectors = rng.integers(-spread, spread, (500, 3))
            cluster, distance = clustering.VantageTree(centroids).nearest(vectors)
            plain = clustering.squared_distances(vectors, centroids)
            assert (cluster == plain.argmin(axis=1)).all() and (distance == plain.min(axis=1)).all()


def plain_clusters(rows, k, rounds, seed):
    ids, vectors = [i for i, _ in rows], np.array([v for _, v in rows], np.int64)
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())[:k]
    centroids = vectors[first].copy()
    for turn in range(rounds + 1):
        away = np.square(vectors[:, None] - centroids[None]).sum(axis=2)
        cluster = away.argmin(axis=1)
        if turn < rounds:
            for c in set(cluster.tolist()):
                own = vectors[cluster == c]
                centroids[c] = own.sum(axis=0) // len(own)
    return {i: (int(c), int(a[c])) for i, c, a in zip(ids, cluster, away)}, centroids


def test_clusters_equal_plain_rounds(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.integers(-9, 9, 4) / 4).tolist()) for i in range(300)]
    odd = [(900, None), (901, [1.0, 2.0]), (902, [1.0, None, 0.0, 0.0]), (903, [float("nan")] * 4), (904, [float("inf")] * 4)]
    table = spark.createDataFrame([(i, v, 7) for i, v in rows + odd], "vec_id long, embedding array<float>, cluster int")
    made, centroids = clustering.centroid_clusters(clustering.whole_vectors(table, dims=4, scale=4), k=9, rounds=3)
    expected, plain = plain_clusters([(i, [int(4 * x) for x in v]) for i, v in rows], 9, 3, clustering.SEED)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in made.collect()} == expected
    assert (centroids == plain).all()


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5])], "vec_id long, embedding array<float>")
    made, centroids = clustering.centroid_clusters(clustering.whole_vectors(table, dims=2))
    assert len(centroids) == 2 and [tuple(r) for r in made.collect()] == [(1, 0, 0)] * 2
    assert clustering.centroid_clusters(clustering.whole_vectors(table, dims=3))[0].count() == 0
