"""Factor models: the ridge solution, errors against simpler models, and ids of any size."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastegrid.operators.evaluation import holdout_split
from tastegrid.operators.predictors import factorization
from tastegrid.operators.predictors.baseline import fit_baseline
from tastegrid.operators.predictors.factorization import Shape, fit_biased_mf, fit_nmf, fit_svdpp, solve_users
from tastegrid.plans.base import load_valid
from tests.conftest import scale_folder


def _mae(model, pairs):
    return model.predict(pairs).agg(F.avg(F.abs(F.col("prediction") - F.col("rating")))).first()[0]


def test_user_vectors_are_ridge_solutions():
    rng = np.random.default_rng(3)
    sizes = np.array([1, 7, 3, 7])  # fewer and more ratings than factors
    q, y, e = rng.normal(size=(18, 4)), rng.normal(size=(18, 4)), rng.normal(size=18)
    for implicit in (False, True):
        got = solve_users(sizes, e, q, y, Shape(4, 0.1, implicit))
        for w, rows in zip(got, np.split(np.arange(18), np.cumsum(sizes)[:-1])):
            z = y[rows].sum(0) / np.sqrt(len(rows)) * implicit
            p = np.linalg.solve(q[rows].T @ q[rows] + 0.1 * len(rows) * np.eye(4), q[rows].T @ (e[rows] - q[rows] @ z))
            assert np.allclose(w, p + z)


def test_nonnegative_vectors_from_normal_matrices(monkeypatch):
    """Users solved a few at a time get what plain updates over their own ratings give."""
    monkeypatch.setattr(factorization, "NORMALS", 2 * 3 * 3)
    rng = np.random.default_rng(4)
    sizes, q, e = np.array([1, 5, 2, 5, 3]), rng.random((16, 3)), 20 * rng.random(16)
    got = solve_users(sizes, e, q, q, Shape(3, 0.06, nonnegative=True))
    for w, rows in zip(got, np.split(np.arange(16), np.cumsum(sizes)[:-1])):
        want = np.ones(3)
        for _ in range(factorization.UPDATES):
            want *= q[rows].T @ e[rows] / (q[rows].T @ (q[rows] @ want) + 0.06 * len(rows) * want + 1e-12)
        assert np.allclose(w, want)


def test_joined_factors_agree_with_shipped_ones(spark, monkeypatch):
    v = load_valid(spark, scale_folder("sf0.001")).select("user_id", "item_id", "rating")
    scores = lambda: [r.prediction for r in fit_biased_mf(v, factors=4, epochs=2).predict(v).orderBy("user_id", "item_id").collect()]
    shipped = scores()
    monkeypatch.setattr(factorization, "SHIPPED", 0)
    assert np.allclose(shipped, scores())


def test_hold_out_errors_are_below_the_baselines(spark):
    split = holdout_split(load_valid(spark, scale_folder("sf0.01"))).persist()
    train, test = (split.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    plain = _mae(fit_baseline(train), test)
    assert _mae(fit_biased_mf(train, factors=20, epochs=6), test) < plain
    assert _mae(fit_svdpp(train, epochs=6), test) < plain
    split.unpersist()


@pytest.mark.parametrize("fit", [fit_biased_mf, fit_svdpp, fit_nmf])
def test_large_ids_and_unknown_sides(spark, fit):
    # Ratings made up for the test: two kinds of users with opposite tastes.
    far = 1 << 40
    rows = [(far + u, far + i, 8.0 if (u + i) % 2 else -8.0) for u in range(12) for i in range(6) if (u, i) != (0, 0)]
    train = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double")
    model = fit(train, factors=3, epochs=5)
    assert _mae(model, train) < 2
    asked = spark.createDataFrame([(far, far), (None, None), (1, 1)], "user_id bigint, item_id bigint")
    got = {r.user_id: r.prediction for r in model.predict(asked).collect()}
    assert got[far] < 0
    assert got[None] == pytest.approx(model.mu) and got[1] == pytest.approx(model.mu)
    if fit is fit_nmf:
        assert model.items.where(F.exists("q", lambda x: x < 0)).isEmpty()
        assert model.users.where(F.exists("w", lambda x: x < 0)).isEmpty()
