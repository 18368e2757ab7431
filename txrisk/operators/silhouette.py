"""Exact silhouette of one or more labelings of the same points.

For point i in cluster A: a = mean Euclidean distance to the other members
of A, b = smallest mean distance to the members of another cluster, and
s = (b - a) / max(a, b); a point alone in its cluster (or with a = b = 0)
scores 0.  The score is the mean of s.

Every point's distances to all others count, but only those to points nearby
are worked out one by one.  Large tables are cut into regions.  The distance to a point
changes so evenly over a region seen from afar that a few hundred stand-ins with weights
give the same sums as all of its points (polynomial interpolation).  Neighbouring
regions also share stand-ins, for use from further away, so each region looks at about
as many others however large the table is.  The score agrees with the one from all pairs to about
nine digits.  Small tables are one region, where every pair is worked out.

One task works out a whole area, some neighbouring regions, and receives the points of
the regions close to it.  Its sums are complete, so points are shuffled a few times each
and sums not at all.

The points of a single region meet in blocks: every unordered pair of blocks is
one row, and a vectorized NumPy kernel turns a pair into each point's distance
sums per cluster.  A distance is worked out once and counts for both of its points.
Tiles are small enough for a core's cache and hold points of one group only (equal in all
labelings), so plain row and column sums do.  No row per point pair is ever created.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.operators.materialize import materialize
from txrisk.session import ship_package


TILE = (128, 512)  # points on each side of one distance matrix
CLOSE = 1e-10  # squared distances below this share of the points' squared extent are worked out from differences
DEGREE = 10  # of the polynomials that describe distances between far regions
APART = 1.5  # a region is seen from afar when the gap is this many times its longest side
CUT_SAMPLE = 100_000  # points that place the cuts between regions
AREA = 16_384  # points, at most about, in the regions that one task works out


def stand_in_grid(dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stand-ins in the cube from -1 to 1, the degrees of all polynomials up to DEGREE, and the matrix from values to coefficients.

    Stand-ins are chosen one after another from a Chebyshev grid, each where the polynomials are told apart best.
    """
    grid = np.array(list(itertools.product(np.cos((np.arange(DEGREE + 1) + 0.5) * np.pi / (DEGREE + 1)), repeat=dims)))
    degrees = np.array([e for e in itertools.product(range(DEGREE + 1), repeat=dims) if sum(e) <= DEGREE])
    values = np.prod(np.cos(degrees * np.arccos(grid)[:, None]), axis=2)
    rest, chosen = values.copy(), []
    for _ in degrees:
        chosen.append(int(np.argmax((rest * rest).sum(axis=1))))
        way = rest[chosen[-1]] / np.linalg.norm(rest[chosen[-1]])
        rest -= np.outer(rest @ way, way)
    return grid[chosen], degrees, np.linalg.inv(values[chosen])


def stand_ins(box: np.ndarray, grid: tuple) -> np.ndarray:
    """Where the stand-ins of a region lie, as columns; ``box`` has its lower and upper corner."""
    return box.sum(axis=0)[:, None] / 2 + (box[1] - box[0])[:, None] / 2 * grid[0].T


def shares(x: np.ndarray, box: np.ndarray, grid: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices whose product gives the share of each point of a region in each of its stand-ins."""
    middle, half = box.sum(axis=0)[:, None] / 2, (box[1] - box[0])[:, None] / 2
    angle = np.arccos(np.clip((x - middle) / np.where(half > 0, half, 1), -1, 1))
    powers = np.cos(np.arange(DEGREE + 1) * angle[:, :, None])
    return math.prod(p[:, e] for p, e in zip(powers, grid[1].T)), grid[2]


def _exact_where_close(found: np.ndarray, limit: float, x: np.ndarray, y: np.ndarray) -> None:
    """Squared distances up to ``limit`` have lost digits; they are summed from the differences instead."""
    near = found <= limit
    close = np.flatnonzero(near.any(axis=1))
    if np.count_nonzero(near[close]) > near.size // 16:
        found[:] = _squared(x[:, :, None], y[:, None])
    elif len(close):
        i, j = np.divmod(np.flatnonzero(near[close]), found.shape[1])
        found[close[i], j] = _squared(x[:, close[i]], y[:, j])


def weighted_distances(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per point of x, the sums of its distances to y under each column of weights."""
    total = np.zeros((x.shape[1], weights.shape[1]))
    for i in range(0, x.shape[1], TILE[0]):
        a = x[:, i:i + TILE[0]]
        origin = a.mean(axis=1, keepdims=True)
        a, b = a - origin, y - origin
        a2, b2 = (a * a).sum(axis=0), (b * b).sum(axis=0)
        xs, ys = np.vstack([-2 * a, a2, np.ones_like(a2)]).T.copy(), np.vstack([b, np.ones_like(b2), b2])
        for j in range(0, y.shape[1], TILE[1]):
            cols = slice(j, j + TILE[1])
            found = xs @ ys[:, cols]
            _exact_where_close(found, CLOSE * (a2.max() + b2[cols].max()), a, b[:, cols])
            total[i:i + TILE[0]] += np.sqrt(found, out=found) @ weights[cols]
    return total


def cuts(x: np.ndarray, most: int, numbers: Iterator[int]) -> tuple | int:
    """Halves the space until each region holds at most ``most`` of the points: (axis, cut, lower, upper) or a region's number."""
    low, high = x.min(axis=1), x.max(axis=1)
    axis = int(np.argmax(high - low))
    if x.shape[1] <= most or not 0 < high[axis] - low[axis] < math.inf:
        return next(numbers)
    cut = low[axis] + (high[axis] - low[axis]) / 2
    cut = cut if cut < high[axis] else low[axis]
    below = x[axis] <= cut
    return axis, float(cut), cuts(x[:, below], most, numbers), cuts(x[:, ~below], most, numbers)


def regions_of(x: np.ndarray, tree: tuple | int) -> np.ndarray:
    """The number of each point's region."""
    if isinstance(tree, int) or not x.shape[1]:
        return np.full(x.shape[1], tree if isinstance(tree, int) else 0)
    axis, cut, lower, upper = tree
    below, found = x[axis] <= cut, np.empty(x.shape[1], dtype=np.int64)
    found[below], found[~below] = regions_of(x[:, below], lower), regions_of(x[:, ~below], upper)
    return found


def close_regions(boxes: np.ndarray, views: np.ndarray | None = None) -> np.ndarray:
    """Which boxes (lower and upper corners) lie too close for stand-ins, seen from each of the boxes or ``views``."""
    views = boxes if views is None else views
    gap = np.sqrt(sum(np.maximum(0, np.maximum(a[:, None] - d, c - b[:, None])) ** 2
                      for a, b, c, d in zip(views[:, 0].T, views[:, 1].T, boxes[:, 0].T, boxes[:, 1].T)))
    side = (boxes[:, 1] - boxes[:, 0]).max(axis=1)
    return (gap < APART * side) & (side > 0)


def region_groups(tree: tuple | int, boxes: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
    """Boxes and members of all regions and of the groups that two neighbours form, again and again; the last group has all."""
    boxes, members = list(boxes), [[] for _ in boxes]

    def add(tree: tuple | int) -> int:
        if isinstance(tree, int):
            return tree
        one, other = add(tree[2]), add(tree[3])
        boxes.append(np.array([np.minimum(boxes[one][0], boxes[other][0]), np.maximum(boxes[one][1], boxes[other][1])]))
        members.append([one, other])
        return len(boxes) - 1

    add(tree)
    return np.array(boxes), members


def view_from(region: int, boxes: np.ndarray, members: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a region's points look at: stand-ins so far away that the region's own stand-ins see enough,
    other stand-ins, and regions whose points count one by one."""
    own, look, found = boxes[region:region + 1], np.array([len(boxes) - 1]), ([], [], [])
    while len(look):
        close, wide = close_regions(boxes[look], own)[0], close_regions(own, boxes[look])[:, 0]
        single = np.array([not members[i] for i in look])
        for to, which in zip(found, (~close & ~wide, ~close & wide, close & single)):
            to.extend(look[which].tolist())
        look = np.array([m for i in look[close & ~single] for m in members[i]], dtype=int)
    return tuple(np.array(f, dtype=int) for f in found)


def _tiles(group: np.ndarray, size: int) -> list[tuple[int, slice]]:
    """Slices of at most ``size`` neighbours of one group, from sorted groups."""
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
    return [(int(group[a]), slice(i, min(i + size, b)))
            for a, b in zip(edges[:-1], edges[1:]) for i in range(a, b, size)]


def _squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between points given as columns, summed from the differences."""
    return sum((a - b) ** 2 for a, b in zip(x, y))


def distance_sums(left: np.ndarray, left_group: np.ndarray, right: np.ndarray, right_group: np.ndarray,
                  n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Per point of either side, its summed distances to each group of the other side.

    Points are columns, one row per dimension, sorted by group.  |x|^2 - 2xy + |y|^2 is one
    matrix product per tile, but loses digits where points lie close together; the distances
    of those pairs are worked out from the differences.
    """
    sums = np.zeros((n_groups, left.shape[1])), np.zeros((n_groups, right.shape[1]))
    space, ones = np.empty(TILE[0] * TILE[1]), np.ones(max(TILE))
    columns = _tiles(right_group, TILE[1])
    for g, rows in _tiles(left_group, TILE[0]):
        origin = left[:, rows].mean(axis=1, keepdims=True)
        x, y = left[:, rows] - origin, right - origin
        x2, y2 = (x * x).sum(axis=0), (y * y).sum(axis=0)
        xs, ys = np.vstack([-2 * x, x2, np.ones_like(x2)]).T.copy(), np.vstack([y, np.ones_like(y2), y2])
        n, widest = len(x2), x2.max()
        for h, cols in columns:
            m = cols.stop - cols.start
            found = np.matmul(xs, ys[:, cols], out=space[:n * m].reshape(n, m))
            _exact_where_close(found, CLOSE * (widest + y2[cols].max()), x, y[:, cols])
            np.sqrt(found, out=found)
            sums[0][h, rows] += found @ ones[:m]
            sums[1][g, cols] += ones[:n] @ found
    return sums


def _points(block: pa.StructArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Ids, groups and coordinates of a block, sorted by group."""
    ids, group, *x = block.flatten()
    x = np.array([c.to_numpy(zero_copy_only=False) for c in x])
    # By distance from the middle within a group, so that outliers share few tiles.
    order = np.lexsort([(x * x).sum(axis=0), group.to_numpy()])
    return ids.take(pa.array(order)), group.to_numpy()[order], x[:, order]


def _sums_batch(ids: pa.Array, group: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([ids, pa.array(group), *map(pa.array, sums)],
                                      names=["id", "grp", *(f"s{i}" for i in range(len(sums)))])


def _pair_kernel(members: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums per cluster for the points of block pairs; ``members`` says which groups each cluster holds."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, one, other in zip(batch["same"].to_pylist(), batch["one"], batch["other"]):
                sides = [_points(one.values), _points(other.values)]
                found = distance_sums(sides[0][2], sides[0][1], sides[1][2], sides[1][1], members.shape[1])
                # A block met by itself has each distance on both sides already.
                for (ids, group, _), sums in list(zip(sides, found))[:1 if same else 2]:
                    yield _sums_batch(ids, group, members @ sums)

    return kernel


def _by_region(batches: Iterator[pa.RecordBatch], axes: list[str]) -> Iterator[tuple]:
    """Area, region, groups, counts and places of the points of one region and area after another."""
    rows = pa.Table.from_batches(batches)
    rows = rows.sort_by([("area", "ascending"), ("region", "ascending")])
    area, region, group, count = (rows[c].to_numpy() for c in ("area", "region", "grp", "n"))
    x = np.array([rows[c].to_numpy() for c in axes])
    edges = [0, *(np.flatnonzero(np.diff(area) | np.diff(region)) + 1).tolist(), len(area)]
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(area[a]), int(region[a]), group[a:b], count[a:b], x[:, a:b]


def _region_sums(points: DataFrame, axes: list[str], members: np.ndarray) -> DataFrame:
    """Each place's distance sums per cluster, with its group and number of points, worked out by regions.

    Points that lie in one place and group are one row, so a crowded place is no more work than others.
    A sample places the cuts between regions; every point then goes to its region.  The
    stand-ins of all regions are sent to every task, so regions grow in number more slowly than points.
    """
    spark, k, grid = points.sparkSession, len(members), stand_in_grid(len(axes))
    points = materialize(points.groupBy("grp", *axes).agg(F.count("*").alias("n")))
    n = points.count()
    sample = points.where(F.pmod(F.xxhash64("grp", *axes), F.lit(math.ceil(n / CUT_SAMPLE))) == 0).select(*axes).toArrow()
    sample = np.array([c.to_numpy() for c in sample.columns])
    most = sample.shape[1] / (n / 150) ** (2 / 3) * (k + 1) / (k + 3)
    tree = cuts(sample, math.ceil(most), itertools.count())
    sampled = np.bincount(regions_of(sample, tree))
    areas = max(math.ceil(n / AREA), min(len(sampled), spark.sparkContext.defaultParallelism))
    area_of = (np.cumsum(sampled) - sampled) * areas // sample.shape[1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region = regions_of(np.array([batch[c].to_numpy(zero_copy_only=False) for c in axes]), tree)
            yield batch.append_column("region", pa.array(region)).append_column("area", pa.array(area_of[region]))

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, region, group, count, x in _by_region(batches, axes):
            box = np.array([x.min(axis=1), x.max(axis=1)])
            basis, inverse = shares(x, box, grid)
            weights = inverse.T @ (basis.T @ (members[:, group] * count).T)
            yield pa.RecordBatch.from_pydict({"region": [region], "box": [box.ravel()], "weights": [weights.ravel()]})

    whole = T.StructType([*points.schema.fields, T.StructField("region", T.LongType()), T.StructField("area", T.LongType())])
    placed = materialize(points.mapInArrow(place, whole).repartitionById(areas, F.col("area").cast("int")))
    found = placed.mapInArrow(summaries, "region long, box array<double>, weights array<double>").toArrow().sort_by("region")
    box, weights = (found[c].combine_chunks().flatten().to_numpy() for c in ("box", "weights"))
    boxes, groups = region_groups(tree, box.reshape(-1, 2, len(axes)))
    weights = [*weights.reshape(len(found), -1, k)]
    for i in range(len(weights), len(boxes)):
        parts = [(weights[j], *shares(stand_ins(boxes[j], grid), boxes[i], grid)) for j in groups[i]]
        weights.append(sum(inverse.T @ (basis.T @ w) for w, basis, inverse in parts))
    views = [view_from(region, boxes, groups) for region in range(len(area_of))]
    shared = spark.sparkContext.broadcast((boxes, np.array(weights), views))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        boxes, weights, views = shared.value
        at = lambda which: np.hstack([np.empty((len(axes), 0)), *(stand_ins(boxes[i], grid) for i in which)])
        for area, regions in itertools.groupby(_by_region(batches, axes), key=lambda r: r[0]):
            regions = {region: (group, count, x) for _, region, group, count, x in regions}
            for region in (r for r in regions if area_of[r] == area):
                group, count, x = regions[region]
                far, single, close = views[region]
                near = [regions[r] for r in close]
                total = weighted_distances(
                    x, np.hstack([at(single), *(y for _, _, y in near)]),
                    np.vstack([weights[single].reshape(-1, k), *((members[:, g] * c).T for g, c, _ in near)]))
                if len(far):
                    basis, inverse = shares(x, boxes[region], grid)
                    total += basis @ (inverse @ weighted_distances(stand_ins(boxes[region], grid), at(far), weights[far].reshape(-1, k)))
                yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(count), *map(pa.array, total.T)],
                                                 names=["grp", "n", *(f"s{i}" for i in range(k))])

    # A region's points go to its own area and to those with a region that they are close to.
    needed = np.unique([(r, area_of[region]) for region, (_, _, close) in enumerate(views) for r in [region, *close]], axis=0)
    needed = spark.createDataFrame(pa.table({"region": needed[:, 0], "area": needed[:, 1]}))
    copies = placed.drop("area").join(F.broadcast(needed), "region")
    return copies.repartitionById(areas, F.col("area").cast("int")).mapInArrow(
        sums, ", ".join(["grp int, n long", *(f"s{i} double" for i in range(k))]))


def silhouettes(points: DataFrame, key: str, features: Sequence[str], labelings: Sequence[str],
                block_size: int = 32_768, one_region: int = 40_000) -> DataFrame:
    """Exact Euclidean silhouette of each labeling column.

    Tables of more than ``one_region`` points are cut into regions, if they have at most three features.

    Returns (labeling, silhouette, points, groups): ``labeling`` is the
    column name, ``groups`` the number of non-empty clusters, and the score
    is NULL when there is only one cluster or none.
    """
    spark = points.sparkSession
    ship_package(spark)
    base = materialize(points.select(
        F.col(key).cast("bigint").alias("id"),
        F.array(*[F.col(c).cast("bigint") for c in labelings]).alias("lab"),
        *[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)]))
    # One row per combination of clusters that occurs.
    groups = sorted((tuple(r["lab"]), r["count"]) for r in base.groupBy("lab").count().collect())
    n = sum(count for _, count in groups)
    clusters = sorted({(j, c) for lab, _ in groups for j, c in enumerate(lab)})
    members = np.array([[float(lab[j] == c) for lab, _ in groups] for j, c in clusters]).reshape(len(clusters), len(groups))
    sizes = [sum(count for lab, count in groups if lab[j] == c) for j, c in clusters]
    result = "labeling string, silhouette double, points bigint, groups int"
    own = [[i for i, (labeling, _) in enumerate(clusters) if labeling == j] for j in range(len(labelings))]
    if not n:
        return spark.createDataFrame([(c, None, 0, 0) for c in labelings], result)

    codes = F.create_map(*[x for i, (lab, _) in enumerate(groups) for x in (F.array(*map(F.lit, lab)).cast("array<bigint>"), F.lit(i))])
    axes = [f"x{i}" for i in range(len(features))]
    grouped = base.select("id", codes[F.col("lab")].alias("grp"), *axes)
    names = [f"s{i}" for i in range(len(clusters))]
    if n <= one_region or len(features) > 3:
        # Enough pairs of blocks to occupy the cluster, and no block larger than a task can hold with ease.
        enough = math.ceil(math.sqrt(8 * spark.sparkContext.defaultParallelism))
        n_blocks = max(1, math.ceil(n / block_size), min(enough, math.ceil(n / TILE[1])))
        blocks = materialize(grouped.groupBy(F.lit(0).alias("region"), F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("part")).agg(
            F.collect_list(F.struct("id", "grp", *axes)).alias("own")))
        one = blocks.select("region", F.col("part").alias("p"), F.col("own").alias("one"))
        other = blocks.select("region", F.col("part").alias("q"), F.col("own").alias("other"))
        pairs = one.join(other, "region").where("p <= q").select(F.expr("p = q").alias("same"), "one", "other")
        sums = pairs.repartition(n_blocks * (n_blocks + 1) // 2).mapInArrow(
            _pair_kernel(members), ", ".join(["id long, grp int", *(f"{s} double" for s in names)]))
        sums = sums.groupBy("id", "grp").agg(*[F.sum(s).alias(s) for s in names]).withColumn("n", F.lit(1))
    else:
        sums = _region_sums(grouped.select("grp", *axes), axes, members)

    def score(j: int) -> F.Column:
        """A point's score in one labeling, from its distance sums to the clusters."""
        inside = lambda i: F.col("grp").isin([g for g, (lab, _) in enumerate(groups) if lab[j] == clusters[i][1]])
        a = F.coalesce(*[F.when(inside(i), F.col(names[i]) / (sizes[i] - 1) if sizes[i] > 1 else F.lit(None)) for i in own[j]])
        b = F.array_min(F.array(*[F.when(~inside(i), F.col(names[i]) / sizes[i]) for i in own[j]]))
        return F.when(a.isNull() | b.isNull() | (F.greatest(a, b) == 0), 0.0).otherwise((b - a) / F.greatest(a, b))

    means = sums.agg(*[(F.sum(score(j) * F.col("n")) / F.sum("n")).alias(f"m{j}") for j in range(len(labelings))],
                     F.sum("n").alias("points"))
    return means.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("labeling"), (F.col(f"m{j}") if len(own[j]) > 1 else F.lit(None).cast("double")).alias("silhouette"),
        F.col("points"), F.lit(len(own[j])).alias("groups")) for j, c in enumerate(labelings)])))


def squared_silhouette(points: DataFrame, features: Sequence[str], label: str) -> float:
    """Silhouette with squared Euclidean distances, in linear time.

    MLlib's ``ClusteringEvaluator`` needs only per-cluster sums, so it scales
    to any number of points; it is a different score from the Euclidean one
    above (distances are squared), offered for tables where the exact score's
    quadratic cost is out of reach.
    """
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=list(features), outputCol="_features").transform(
        points.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("int").alias("_label")))
    return ClusteringEvaluator(featuresCol="_features", predictionCol="_label",
                               distanceMeasure="squaredEuclidean").evaluate(vec)
