"""Similarity, clustering and predictors checked against brute force on small built inputs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tastegrid.operators import clustering, similarity
from tastegrid.operators.clustering import _lloyd, cluster_in_groups, cluster_users, user_features
from tastegrid.operators.predictors.coclustering import fit_co_clustering
from tastegrid.operators.predictors.slope_one import fit_slope_one
from tastegrid.operators.similarity import all_pairs, sparse_vectors, top_neighbours

# Ratings made up for the tests: four users, three restaurants, one user with a
# single rating and one pair with no shared restaurant.
RATINGS = [(1, 1, 4.0), (1, 2, -2.0), (1, 3, 1.5), (2, 1, 3.0), (2, 2, 0.5), (3, 3, -7.0), (4, 1, 2.0),
           (4, 2, 2.0), (4, 3, 2.0)]


def _frames(spark):
    r = spark.createDataFrame(RATINGS, "user_id bigint, item_id bigint, rating double")
    items = spark.createDataFrame([(1,), (2,), (3,)], "item_id bigint")
    return r, items


def _brute(metric: str):
    by_user = {}
    for u, i, x in RATINGS:
        by_user.setdefault(u, {})[i] = x
    out = {}
    for a in by_user:
        for b in by_user:
            if a >= b:
                continue
            common = set(by_user[a]) & set(by_user[b])
            if not common:
                continue
            if metric == "cosine":
                dot = sum(by_user[a][i] * by_user[b][i] for i in common)
                na = math.sqrt(sum(x * x for x in by_user[a].values()))
                nb = math.sqrt(sum(x * x for x in by_user[b].values()))
                s = dot / (na * nb) if na * nb else 0.0
            else:
                msd = sum((by_user[a][i] - by_user[b][i]) ** 2 for i in common) / len(common)
                s = 1.0 / (1.0 + msd)
            if s != 0:
                out[(a, b)] = s
    return out


@pytest.mark.parametrize("metric", ["cosine", "msd"])
@pytest.mark.parametrize("tile", [1, 2, 1024])
def test_all_pairs_matches_brute_force(spark, metric, tile):
    r, items = _frames(spark)
    got = {(x.user_a, x.user_b): x.similarity for x in all_pairs(sparse_vectors(r, items), metric, tile).collect()}
    want = _brute(metric)
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == pytest.approx(value)


def test_top_neighbours_ranks_and_excludes_self(spark):
    r, items = _frames(spark)
    vecs = sparse_vectors(r, items)
    rows = top_neighbours(vecs, vecs, "msd", k=2, tile=1).collect()
    pairs = _brute("msd")
    sym = {**pairs, **{(b, a): s for (a, b), s in pairs.items()}}
    for u in {x.user_id for x in rows}:
        mine = sorted([x for x in rows if x.user_id == u], key=lambda x: x.rank)
        want = sorted(((-s, v) for (a, v), s in sym.items() if a == u and s > 0))[:2]
        assert [x.neighbour_id for x in mine] == [v for _, v in want]
        assert [x.rank for x in mine] == list(range(1, len(mine) + 1))


def test_slope_one_matches_brute_force(spark):
    r, _ = _frames(spark)
    model = fit_slope_one(r)
    pairs = spark.createDataFrame([(2, 3), (3, 1), (9, 1), (None, 2)], "user_id bigint, item_id bigint")
    got = {(x.user_id, x.item_id): x.prediction for x in model.predict(pairs).collect()}
    by_user = {}
    for u, i, x in RATINGS:
        by_user.setdefault(u, {})[i] = x
    mu = sum(x for _, _, x in RATINGS) / len(RATINGS)

    def dev(i, j):
        d = [by_user[u][i] - by_user[u][j] for u in by_user if i in by_user[u] and j in by_user[u]]
        return (sum(d) / len(d)) if d else None

    def brute(u, i):
        if u not in by_user:
            return mu
        mean_u = sum(by_user[u].values()) / len(by_user[u])
        rel = [dev(i, j) for j in by_user[u] if dev(i, j) is not None]
        return mean_u + (sum(rel) / len(rel) if rel else 0.0)

    assert got[(2, 3)] == pytest.approx(brute(2, 3))
    assert got[(3, 1)] == pytest.approx(brute(3, 1))
    assert got[(9, 1)] == pytest.approx(mu)
    assert got[(None, 2)] == pytest.approx(mu)


def _nearest_centre_violations(pdf: pd.DataFrame, group=None) -> int:
    bad = 0
    for _, sub in (pdf.groupby(group) if group else [(0, pdf)]):
        cent = sub.groupby("cluster_id")[["mean_user", "std_user"]].mean()
        x = sub[["mean_user", "std_user"]].to_numpy()
        d = ((x[:, None, :] - cent.to_numpy()[None]) ** 2).sum(2)
        own = d[np.arange(len(x)), cent.index.get_indexer(sub["cluster_id"])]
        bad += int((own > d.min(1) + 1e-9).sum())
        assert sorted(cent.index) == list(range(len(cent)))
    return bad


def _random_features(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    means = np.round(rng.normal(0, 3, n), 1)
    stds = np.round(np.abs(rng.normal(2, 1, n)), 1)
    # Repeated feature pairs on purpose: equal pairs must share a cluster.
    means[:20], stds[:20] = 1.0, 2.0
    rows = [(int(i), float(m), float(s)) for i, (m, s) in enumerate(zip(means, stds))]
    return spark.createDataFrame(rows, "user_id bigint, mean_user double, std_user double")


def test_cluster_users_laws(spark):
    feats = _random_features(spark)
    assigned, wcss = cluster_users(feats, k=12, restarts=3, max_iter=200)
    pdf = assigned.toPandas()
    assert len(pdf) == 400 and pdf["cluster_id"].nunique() == 12
    assert _nearest_centre_violations(pdf) == 0
    assert pdf.loc[:19, "cluster_id"].nunique() == 1
    assert wcss > 0


def test_all_starts_share_each_pass_over_the_users(spark, monkeypatch):
    served = []
    step = clustering._step
    monkeypatch.setattr(clustering, "_step", lambda points, centres: served.append(len(centres)) or step(points, centres))
    cluster_users(_random_features(spark), k=12, restarts=3, max_iter=5)
    assert served[0] == 3 and len(served) <= 5


def test_cluster_in_groups_laws(spark):
    feats = _random_features(spark).selectExpr("user_id", "CAST(user_id % 3 AS INT) AS group_id", "mean_user",
                                               "std_user")
    pdf = cluster_in_groups(feats, restarts=3).toPandas()
    assert len(pdf) == 400
    assert _nearest_centre_violations(pdf, "group_id") == 0
    for g, sub in pdf.groupby("group_id"):
        assert sub["cluster_id"].nunique() <= len(sub) // 2


def test_group_clusters_keep_their_number():
    # Points made up for the test, with many near copies, where some starting centres lose all their points.
    for seed in range(20):
        rng = np.random.default_rng(seed)
        x = np.round(np.concatenate([rng.normal(0, 0.05, (150, 2)), rng.normal(3, 2, (150, 2))]), 2)
        k = 100
        labels, centres, wcss = _lloyd(x, k, rng, 300)
        assert len(np.unique(labels)) == len(centres) == k
        d = ((x[:, None, :] - centres[None]) ** 2).sum(2)
        assert (d[np.arange(len(x)), labels] <= d.min(1) + 1e-12).all()
        assert wcss == pytest.approx(d.min(1).sum())


def test_points_of_resting_centres_meet_only_moved_ones(monkeypatch):
    met = []
    nearest = clustering._nearest
    monkeypatch.setattr(clustering, "_nearest", lambda x, centres, *found: met.append(len(x) * len(centres)) or nearest(x, centres, *found))
    x = np.random.default_rng(2).normal(size=(2000, 2))  # made-up points
    labels, centres, _ = _lloyd(x, 1000, np.random.default_rng(3), 300)
    d = ((x[:, None, :] - centres[None]) ** 2).sum(2)
    assert (d[np.arange(len(x)), labels] <= d.min(1) + 1e-12).all()
    assert met[0] == 2000 * 1000 and met[-1] < met[0] / 20


def test_user_features_single_rating_has_zero_deviation(spark):
    r, _ = _frames(spark)
    f = {x.user_id: x for x in user_features(r).collect()}
    assert f[3].std_user == 0.0 and f[3].mean_user == -7.0


def test_co_clustering_predicts_in_scale_and_defaults(spark):
    r, _ = _frames(spark)
    model = fit_co_clustering(r, user_k=2, item_k=2, epochs=3)
    pairs = spark.createDataFrame([(1, 1), (2, 3), (9, 1)], "user_id bigint, item_id bigint")
    got = {(x.user_id, x.item_id): x.prediction for x in model.predict(pairs).collect()}
    assert all(-10 <= v <= 10 for v in got.values())
    assert got[(9, 1)] == pytest.approx(model.mu)


@pytest.mark.parametrize("metric", ["cosine", "msd"])
def test_neighbours_found_in_passes_match_all_pairs(spark, monkeypatch, metric):
    monkeypatch.setattr(similarity, "FIRST_PASS", 8)
    monkeypatch.setattr(similarity, "LATER_PASS", 20)
    rng = np.random.default_rng(0)  # made-up ratings of few values, so that many users are equally similar
    rated = [(u, i, float(rng.integers(-2, 3))) for u in range(90) for i in rng.choice(6, size=rng.integers(1, 5), replace=False).tolist()]
    items = spark.range(6).withColumnRenamed("id", "item_id")
    vecs = sparse_vectors(spark.createDataFrame(rated, "user_id bigint, item_id bigint, rating double"), items)
    got = {(x.user_id, x.rank): x.neighbour_id for x in top_neighbours(vecs, vecs, metric, k=3, tile=40).collect()}
    found = {}
    for x in all_pairs(vecs, metric, tile=25).where("similarity > 0").collect():
        for a, b in ((x.user_a, x.user_b), (x.user_b, x.user_a)):
            found.setdefault(a, []).append((-round(x.similarity, 12), b))
    assert got == {(u, rank): v for u, near in found.items() for rank, (_, v) in enumerate(sorted(near)[:3], 1)}


def test_packed_candidates_are_small_and_serve_several_passes(spark, monkeypatch):
    """Four users a pack and nine blocks on four cores; neighbours come with their rating and a number of their own."""
    rng = np.random.default_rng(1)  # made-up ratings
    rated = {u: {i: float(rng.integers(-2, 3)) for i in rng.choice(20, size=8, replace=False).tolist()} for u in range(90)}
    items = spark.range(20).withColumnRenamed("id", "item_id")
    vecs = sparse_vectors(spark.createDataFrame([(u, i, r) for u in rated for i, r in rated[u].items()], "user_id bigint, item_id bigint, rating double"), items)
    vecs = vecs.withColumn("own", F.col("user_id") * 0.5).persist()
    pack = similarity._packed(vecs.unionByName(vecs.withColumn("user_id", F.col("user_id") + 100)), []).agg(F.sum(F.length("pack")), F.sum("n")).first()
    assert pack[1] == 180 and pack[0] < 180 * 8 * 12 / 2  # half of four bytes an item and eight a rating
    for name, value in (("COLUMNS", 4), ("FIRST_PASS", 8), ("LATER_PASS", 20)):
        monkeypatch.setattr(similarity, name, value)
    assert len(similarity._passes(similarity._packed(vecs, []))) > 2
    asked = vecs.withColumn("req", F.array(F.lit(3), F.lit(7)))
    got = similarity.item_neighbours(asked, vecs, "msd", k=3, tile=10, terms=("val", "own")).collect()
    want = {}
    for u in rated:
        for item in (3, 7):
            near = []
            for v in rated:
                both = rated[u].keys() & rated[v].keys()
                if v != u and item in rated[v] and both:
                    near.append((-round(1 / (1 + sum((rated[u][i] - rated[v][i]) ** 2 for i in both) / len(both)), 12), v))
            want |= {(u, item, rank): (v, rated[v][item], v * 0.5) for rank, (_, v) in enumerate(sorted(near)[:3], 1)}
    assert {(r.user_id, r.req_idx, r["rank"]): (r.neighbour_id, r.val, r.own) for r in got} == want
    vecs.unpersist()


def test_candidates_are_copied_for_each_core_and_not_for_each_thousand_users():
    assert similarity._blocks(n=100_000, tile=similarity.DEFAULT_TILE, m=100, cores=12) == 12
