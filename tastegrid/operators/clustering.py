"""k-means clustering of users on (mean rating, sample deviation).

Two shapes:

- ``cluster_users``: one k-means over all users (k is a small parameter), best of
  several starts by within-cluster sum of squares.  MLlib's ``KMeans`` finds the starts, which
  then move together: a pass over the distinct feature pairs serves them all.
- ``cluster_in_groups``: a separate k-means per rank group with k about half
  the group, so centres are as many as members.  Each (group, start) pair is
  one task running Lloyd's iterations on the group's
  two-column features; the start with the lowest sum of squares is kept per group.
  After the first iteration, only centres that moved are compared with points whose own centre stayed.
  Clusters that become empty are given a point again, so k is kept.

Both iterate to a fixed assignment (or the iteration cap), so each user's
centre, the mean of its members, is a nearest centre, and equal feature
pairs always share a cluster.  Cluster numbers are dense, 0..k'-1, over the
non-empty clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.operators.common import cut_lineage

FEATURES = ("mean_user", "std_user")
# Sums taken in another order move a centre by less than this.
ROUNDING = 1e-12
# So many centres are compared at once, with so many points at most.
LEAF, CHUNK = 16, 1 << 14


def user_features(v: DataFrame) -> DataFrame:
    """Per user with a valid rating: mean_user and std_user (sample deviation, 0 for one rating)."""
    return v.groupBy("user_id").agg(F.avg("rating").alias("mean_user"),
                                    F.coalesce(F.stddev_samp("rating"), F.lit(0.0)).alias("std_user"))


def _dense_labels(assigned: DataFrame, label: str, group: tuple = ()) -> DataFrame:
    """Renumber the labels in use to 0..k'-1 (per group), keeping their order.

    The distinct labels are at most k per group, the bound that makes the
    broadcast safe.
    """
    used = assigned.select(*group, label).distinct()
    w = Window.partitionBy(*group).orderBy(label) if group else Window.orderBy(label)
    renum = used.withColumn("_dense", (F.row_number().over(w) - 1).cast("int"))
    return assigned.join(F.broadcast(renum), [*group, label]).drop(label).withColumnRenamed("_dense", label)


def within_cluster_ss(assigned: DataFrame, label: str = "cluster_id", group: tuple = ()) -> DataFrame:
    """One row per group (or one row): the sum of squared distances of users to their cluster's mean."""
    keys = [*group, label]
    w = Window.partitionBy(*keys)
    d = assigned.select(*keys, *[(F.col(c) - F.avg(c).over(w)).alias(c) for c in FEATURES])
    ss = sum((F.col(c) * F.col(c) for c in FEATURES), F.lit(0.0))
    return d.groupBy(*group).agg(F.sum(ss).alias("wcss"))


def _step(points: DataFrame, centres: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, float]]:
    """For each start, its centres moved to the mean of the points nearest to them, and the sum of squares before the move.

    All starts share one pass over ``points`` (mean_user, std_user, weight); a task returns a row of sums per centre.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {start: np.zeros((len(c), 4)) for start, c in centres.items()}
        for batch in batches:
            x, weight = np.column_stack([batch[c].to_numpy() for c in FEATURES]), batch["weight"].to_numpy()
            for start, c in centres.items():
                labels, best = np.zeros(len(x), dtype=np.int64), np.full(len(x), np.inf)
                _nearest(x, c, labels, best)
                total[start] += np.column_stack([np.bincount(labels, weight * v, len(c)) for v in (1.0, *x.T, best)])
        for start, t in total.items():
            columns = [np.full(len(t), start, dtype=np.int32), np.arange(len(t), dtype=np.int32), *t.T]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["start", "centre", "n", "x", "y", "cost"])

    rows = points.mapInArrow(sums, "start int, centre int, n double, x double, y double, cost double").groupBy("start", "centre").agg(
        *(F.sum(c) for c in ("n", "x", "y", "cost"))).collect()
    moved, cost = {start: c.copy() for start, c in centres.items()}, dict.fromkeys(centres, 0.0)
    for start, centre, n, x, y, ss in rows:
        cost[start] += ss
        if n:
            moved[start][centre] = x / n, y / n
    return {start: (moved[start], cost[start]) for start in centres}


def cluster_users(features: DataFrame, k: int = 100, restarts: int = 10, max_iter: int = 500,
                  seed: int = 0) -> tuple[DataFrame, float]:
    """k-means on (mean_user, std_user), k capped at the number of distinct pairs.

    Returns (user_id, mean_user, std_user, cluster_id) and the lowest
    within-cluster sum of squares over ``restarts`` seeded k-means|| starts.
    All starts move together, one Spark job per iteration; one that no longer moves, but for the rounding of sums, is done.
    """
    feats = features.select("user_id", *FEATURES).persist()
    spark = feats.sparkSession
    points = cut_lineage(feats.groupBy(*FEATURES).agg(F.count(F.lit(1)).cast("double").alias("weight")).repartition(
        spark.sparkContext.defaultParallelism))
    k_eff = max(1, min(k, points.count()))
    centres, final = {}, {}
    if k_eff > 1:
        vec = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(points).persist()
        for start in range(restarts):
            model = KMeans(k=k_eff, maxIter=1, tol=0.0, seed=seed + start, initMode="k-means||", weightCol="weight").fit(vec)
            centres[start] = np.array(model.clusterCenters())
        vec.unpersist()
    for _ in range(max_iter):
        if not centres:
            break
        for start, (moved, cost) in _step(points, centres).items():
            final[start] = cost, centres[start]
            if np.abs(moved - centres[start]).max() <= ROUNDING:
                del centres[start]
            else:
                centres[start] = moved
    best = min(final.values(), key=lambda f: f[0])[1] if final else np.zeros((1, 2))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch[c].to_numpy() for c in FEATURES])
            labels = np.zeros(len(x), dtype=np.int64)
            _nearest(x, best, labels, np.full(len(x), np.inf))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(labels.astype(np.int32))], names=["user_id", *FEATURES, "cluster_id"])

    assigned = feats.mapInArrow(assign, "user_id bigint, mean_user double, std_user double, cluster_id int")
    assigned = _dense_labels(assigned, "cluster_id").select("user_id", *FEATURES, "cluster_id")
    wcss = within_cluster_ss(assigned).first()["wcss"]
    return assigned, float(wcss or 0.0)


def _leaves(centres: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Centres halved along their wider axis again and again, all nodes of a level at once, until at most LEAF are left in each.

    Returns each leaf's centres, with -1 where it has fewer than others, and the nodes' bounds (low, high) by level;
    node n is cut into 2n and 2n + 1.
    """
    order, ends, bounds = np.arange(len(centres)), np.array([0, len(centres)]), []
    while True:
        held, sizes = centres[order], np.diff(ends)
        bounds.append((np.minimum.reduceat(held, ends[:-1]), np.maximum.reduceat(held, ends[:-1])))
        if sizes.max() <= LEAF:
            place = ends[:-1, None] + np.arange(sizes.max())
            return np.where(place < ends[1:, None], order[np.minimum(place, len(order) - 1)], -1), bounds
        node = np.repeat(np.arange(len(sizes)), sizes)
        axis = (bounds[-1][1] - bounds[-1][0]).argmax(axis=1)
        order = order[np.lexsort((held[np.arange(len(held)), axis[node]], node))]
        ends = np.sort(np.concatenate([ends, (ends[:-1] + ends[1:]) // 2]))


def _nearest(x: np.ndarray, centres: np.ndarray, labels: np.ndarray, best: np.ndarray) -> None:
    """Move each point of ``x`` to its nearest centre, in place, if that is nearer than ``best`` (squared distance).

    A group of close centres is searched only for points that it may still serve, so the work
    does not grow with points times centres.
    """
    leaves, bounds = _leaves(centres)
    held = [np.where(leaves >= 0, c[leaves], np.inf) for c in centres.T]
    across, up = np.ascontiguousarray(x.T)

    def apart(points: np.ndarray, node: np.ndarray, level: int) -> np.ndarray:
        total = np.zeros(len(points))
        for axis, column in enumerate((across, up)):
            at, low, high = column[points], *(b[node, axis] for b in bounds[level])
            total += (at - np.minimum(np.maximum(at, low), high)) ** 2
        return total

    def compare(points: np.ndarray, leaf: np.ndarray) -> None:
        d = (across[points, None] - held[0][leaf]) ** 2 + (up[points, None] - held[1][leaf]) ** 2
        at = d.argmin(axis=1)
        d = d[np.arange(len(at)), at]
        nearer = d < best[points]
        points, d, centre = points[nearer], d[nearer], leaves[leaf[nearer], at[nearer]]
        np.minimum.at(best, points, d)  # a point may meet several leaves
        nearest = d == best[points]
        labels[points[nearest]] = centre[nearest]

    for s in range(0, len(x), CHUNK):
        points = np.arange(s, min(s + CHUNK, len(x)))
        new = points[np.isinf(best[points])]
        node = np.zeros(len(new), dtype=np.int64)
        for level in range(1, len(bounds)):  # a first guess for points without a centre
            node = 2 * node + (apart(new, 2 * node + 1, level) < apart(new, 2 * node, level))
        if len(new):
            compare(new, node)
        node = np.zeros(len(points), dtype=np.int64)
        for level in range(len(bounds)):
            if level:
                points, node = np.concatenate([points, points]), np.concatenate([2 * node, 2 * node + 1])
            near = apart(points, node, level) < best[points]
            points, node = points[near], node[near]
        if len(points):
            compare(points, node)


def _reassign(x: np.ndarray, centres: np.ndarray, moved: np.ndarray, labels: np.ndarray, best: np.ndarray) -> None:
    """``_nearest`` after some centres ``moved``: a point whose own centre stayed can only be drawn to one of those."""
    others = np.flatnonzero(moved)
    for points, some in ((np.flatnonzero(moved[labels]), np.arange(len(centres))), (np.flatnonzero(~moved[labels]), others)):
        if len(points) and len(some):
            new, cost = np.full(len(points), -1), best[points]
            _nearest(x[points], centres[some], new, cost)
            drawn = new >= 0
            labels[points[drawn]], best[points] = some[new[drawn]], cost


def _refill(labels: np.ndarray, cost: np.ndarray, k: int) -> None:
    """Give each empty cluster, in place, the costliest point of a cluster that has others left."""
    sizes = np.bincount(labels, minlength=k)
    empty = np.flatnonzero(sizes == 0)
    costliest = iter(np.argsort(-cost, kind="stable") if len(empty) else ())
    for cluster in empty:
        point = next(p for p in costliest if sizes[labels[p]] > 1)
        sizes[labels[point]] -= 1
        labels[point], sizes[cluster] = cluster, 1


def _lloyd(x: np.ndarray, k: int, rng: np.random.Generator, max_iter: int):
    """Lloyd's iterations from k random distinct points; k is kept, at most the number of distinct points.

    Returns (labels, centres, wcss).  Equal points are one point with a weight.
    """
    x, inverse, weight = np.unique(x, axis=0, return_inverse=True, return_counts=True)
    k = max(1, min(k, len(x)))
    centres = x[rng.choice(len(x), size=k, replace=False)]
    labels, best, moved = np.zeros(len(x), dtype=np.int64), np.full(len(x), np.inf), np.ones(k, dtype=bool)
    for step in range(max_iter):
        before = labels.copy()
        _reassign(x, centres, moved, labels, best)
        _refill(labels, best * weight, k)
        if step and np.array_equal(labels, before):
            break
        total = np.bincount(labels, weights=weight, minlength=k)
        last, centres = centres, np.stack([np.bincount(labels, weights=weight * x[:, j], minlength=k) for j in range(x.shape[1])],
                                          axis=1) / total[:, None]
        moved = (centres != last).any(axis=1)
        best = ((x - centres[labels]) ** 2).sum(axis=1)
    return labels[inverse.reshape(-1)], centres, float((best * weight).sum())


def cluster_in_groups(features: DataFrame, restarts: int = 10, max_iter: int = 300, seed: int = 0) -> DataFrame:
    """Per group_id: k-means with k = max(1, members div 2), random starts, best of ``restarts``.

    ``features`` has user_id, group_id, mean_user, std_user.  Each group and start has a task of its own, which holds
    the group's two feature columns and returns its sum of squares only.  The best start of each group is then run
    again for its labels.  Returns (user_id, group_id, cluster_id, mean_user, std_user).
    """
    groups = max(1, features.select("group_id").distinct().count())

    def run(labelled: bool):
        def cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = list(batches)
            rows = pa.Table.from_batches(held).to_pandas() if held else pd.DataFrame(columns=["group_id", "start"])
            for (g, start), mine in rows.groupby(["group_id", "start"]):
                x = mine[list(FEATURES)].to_numpy(dtype=np.float64)
                labels, _, wcss = _lloyd(x, max(1, len(x) // 2), np.random.default_rng([seed, g, start]), max_iter)
                found = mine.drop(columns="start").assign(cluster_id=labels.astype(np.int32)) if labelled else pd.DataFrame(
                    {"group_id": [g], "start": [start], "wcss": [wcss]}).astype({"group_id": np.int32, "start": np.int32})
                yield pa.RecordBatch.from_pandas(found, preserve_index=False)
        return cluster

    own = features.select(F.col("group_id").cast("int").alias("group_id"), "user_id", *FEATURES)
    starts = own.drop("user_id").withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(restarts - 1))))
    costs = cut_lineage(starts.repartitionById(groups * restarts, F.pmod(F.col("group_id") * restarts + F.col("start"), F.lit(groups * restarts)))
                        .mapInArrow(run(False), "group_id int, start int, wcss double"))
    best = costs.groupBy("group_id").agg(F.min_by("start", F.struct("wcss", "start")).alias("start"))
    # One row per group, and a group is a task: few enough to broadcast.
    chosen = own.join(F.broadcast(best), "group_id").repartitionById(groups, F.pmod("group_id", F.lit(groups)))
    return chosen.mapInArrow(run(True), "group_id int, user_id bigint, mean_user double, std_user double, cluster_id int").select(
        "user_id", "group_id", "cluster_id", *FEATURES)
