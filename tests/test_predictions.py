"""The predictors against their definitions on the stored tables, and all of them side by side."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastegrid.operators.predictors.baseline import fit_baseline
from tastegrid.plans import predictions
from tastegrid.plans.base import VALID_RATINGS_SQL, load_valid
from tests.conftest import assert_same_rows, duck_for, scale_folder


def test_neighbours_match_sql(spark):
    folder = scale_folder("sf0.001")
    assert_same_rows(predictions.knn_predictions_law(spark, folder), duck_for(folder), predictions.KNN_PREDICTIONS_LAW_SQL)


@pytest.mark.parametrize("kind, form, own, scale", [("basic", "rating", "0", "1"), ("means", "centred", "mean", "1"),
                                                    ("zscore", "zscore", "mean", "sd"), ("baseline", "residual", "b", "1")])
def test_knn_predictions_average_their_neighbours(spark, kind, form, own, scale):
    folder = scale_folder("sf0.001")
    sql = predictions.KNN_PREDICTIONS_LAW_SQL.rstrip().replace("SELECT line_no, CAST(rank", "-- neighbours\nSELECT line_no, CAST(rank")
    head, law = sql.split("-- neighbours\n")
    con = duck_for(folder)
    want = con.execute(f"""{head}, law AS ({law}),
        own AS (SELECT user_id AS u, mean, CASE WHEN sd > 0 THEN sd ELSE (SELECT stddev_pop(rating) FROM valid) END AS sd FROM stats)
        SELECT line_no, least(10, greatest(-10, {own} + {scale} * sum(similarity * {form}) / sum(similarity)))
        FROM law JOIN (SELECT req.*, mean, sd, mu + coalesce(bu, 0) + coalesce(bi, 0) AS b FROM req JOIN own USING (u) CROSS JOIN mu
                       LEFT JOIN bu10 ON user_id = u LEFT JOIN bi10 ON item_id = i) USING (line_no)
        GROUP BY line_no, mean, sd, b""").fetchall()
    got = {r.line_no: r.prediction for r in getattr(predictions, f"knn_{kind}_predictions")(spark, folder).collect()}
    assert len(want) > 20 and all(got[line] == pytest.approx(p, abs=1e-6) for line, p in want)


def plain_co_clustering(rows: list[tuple], epochs: int = 20, k: int = 3) -> dict:
    """(u, i) -> clusters and estimate, from clusters by id modulo k, with every error summed rating by rating."""
    users, items, r = (np.array(c) for c in zip(*rows))
    (uu, u), (ii, i) = (np.unique(x, return_inverse=True) for x in (users, items))
    mean = lambda keep: r[keep].mean() if keep.any() else r.mean()
    mu_u, mu_i, cu, ci = np.array([mean(u == x) for x in range(len(uu))]), np.array([mean(i == x) for x in range(len(ii))]), uu % k, ii % k

    def means():
        return (np.array([[mean((cu[u] == a) & (ci[i] == b)) for b in range(k)] for a in range(k)]),
                np.array([mean(cu[u] == a) for a in range(k)]), np.array([mean(ci[i] == b) for b in range(k)]))

    def best(errors):
        return np.array([np.flatnonzero(e <= e.min() + 1e-9)[0] for e in errors.T])
    for _ in range(epochs):
        co, mean_u, mean_i = means()
        estimate = lambda a, b: co[a, b] + mu_u[u] - mean_u[a] + mu_i[i] - mean_i[b]
        cu = best(np.array([np.bincount(u, (r - estimate(a, ci[i])) ** 2) for a in range(k)]))
        ci = best(np.array([np.bincount(i, (r - estimate(cu[u], b)) ** 2) for b in range(k)]))
    co, mean_u, mean_i = means()
    return {(x, y): (cu[a], ci[b], co[cu[a], ci[b]] + mu_u[a] - mean_u[cu[a]] + mu_i[b] - mean_i[ci[b]])
            for a, x in enumerate(uu.tolist()) for b, y in enumerate(ii.tolist())}, r.mean()


def test_co_clustering_from_a_fixed_start(spark):
    folder = scale_folder("sf0.001")
    want, mu = plain_co_clustering(duck_for(folder).execute(VALID_RATINGS_SQL + "SELECT user_id, item_id, rating FROM valid").fetchall())
    got = predictions.co_clustering_fixed_start(spark, folder).collect()
    known = 0
    for r in got:
        if (r.user_id, r.item_id) in want:
            cu, ci, estimate = want[r.user_id, r.item_id]
            assert (r.user_cluster, r.item_cluster) == (cu, ci) and r.prediction == pytest.approx(min(10, max(-10, estimate)), abs=1e-6)
            known += 1
        else:
            assert r.prediction == pytest.approx(mu) and None in (r.user_cluster, r.item_cluster)
    assert known > 50


def test_parts_are_fitted_apart(spark):
    """A fit over two parts gives each the model that it would get alone."""
    v = load_valid(spark, scale_folder("sf0.001"))
    halves = [v.where(F.col("user_id") % 2 == p) for p in (0, 1)]
    both = fit_baseline(v.withColumn("part", (F.col("user_id") % 2).cast("int")))
    for p, half in enumerate(halves):
        alone = {r.item_id: r.bi for r in fit_baseline(half).item_bias.collect()}
        together = {r.item_id: r.bi for r in both.item_bias.where(F.col("part") == p).collect()}
        assert together == pytest.approx(alone)


def test_compare_all_predictors(spark, scratch_dir):
    board = predictions.compare_predictors(spark, scale_folder("sf0.001"), out=scratch_dir + "/board").collect()
    assert {r.algorithm for r in board} == set(predictions.ALGORITHMS) and len(board) == 11
    assert [r.test_rmse for r in board] == sorted(r.test_rmse for r in board)
    assert board[-1].algorithm == "normal" and all(0 < r.test_rmse < 12 and r.fit_time > 0 for r in board)
    assert spark.read.option("header", True).csv(scratch_dir + "/board").count() == 11


def test_best_predictor_answers(spark, scratch_dir):
    folder = scale_folder("sf0.001")
    got = predictions.answer_with_best_predictor(spark, folder, ("normal", "baseline"), scratch_dir).collect()
    assert len(got) == duck_for(folder).execute("SELECT count(*) FROM prediction_requests").fetchall()[0][0]
    assert {r.algorithm for r in got} == {"baseline"} and all(len(r.rating.split(".")[1]) == 4 for r in got)
    assert 0 < predictions.answer_with_best_predictor.last_holdout_mae < 6
    assert spark.read.text(scratch_dir + "/answers").count() == len(got)
