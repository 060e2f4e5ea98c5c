"""Baseline predictor: global mean plus regularised user and item biases.

Each epoch sets ``b_i = sum(r - mu - b_u) / (reg_item + n_i)`` and then
``b_u = sum(r - mu - b_i) / (reg_user + n_u)``.  A user's bias follows from the restaurants'
biases and the user's own row of ratings, so an epoch is one pass that shuffles a sum per restaurant
and task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.common import PART, cut_lineage, of_part, with_part
from tastegrid.operators.predictors.base import RatingModel, part_moments
from tastegrid.operators.predictors.user_rows import user_rows


@dataclass
class BaselineModel(RatingModel):
    means: list[float]
    user_bias: DataFrame  # part, user_id, bu
    item_bias: DataFrame  # part, item_id, bi

    def with_estimate(self, pairs: DataFrame, name: str = "b_ui") -> DataFrame:
        """Add the unclipped baseline estimate; an unknown side contributes 0."""
        p = pairs.join(self.user_bias, [PART, "user_id"], "left").join(self.item_bias, [PART, "item_id"], "left")
        return p.withColumn(name, of_part(self.means) + F.coalesce("bu", F.lit(0.0)) + F.coalesce("bi", F.lit(0.0))).drop("bu", "bi")

    def estimate(self, pairs: DataFrame) -> DataFrame:
        return self.with_estimate(pairs, "_raw")


def fit_baseline(train: DataFrame, epochs: int = 10, reg_user: float = 15.0, reg_item: float = 10.0) -> BaselineModel:
    train = with_part(train).select(PART, "user_id", "item_id", "rating")
    means = part_moments(train)[0]
    mu, data = np.array(means), user_rows(train)
    weight = reg_item + data.count
    bi = data.count * (data.mean - mu[data.part]) / weight

    def user_biases(bi: np.ndarray):
        return lambda batch, r: r.per_user(r.value - mu[r.part[r.user]] - bi[r.slot]) / (reg_user + r.sizes)

    for _ in range(epochs - 1):
        find = user_biases(bi)
        bi = data.sums(lambda batch, r: (r.value - mu[r.part[r.user]] - find(batch, r)[r.user])[:, None], 1)[:, 0] / weight
    find = user_biases(bi)
    users = cut_lineage(data.users(lambda batch, r: [find(batch, r)], "bu double"))
    return BaselineModel(means, users, data.items({"bi": bi}))


def baseline_sql(valid_cte: str, epochs: int = 10, reg_user: float = 15.0, reg_item: float = 10.0) -> str:
    """DuckDB text of the same fit, one pair of CTEs per epoch (a reference for tests)."""
    parts = [valid_cte.rstrip() + ",", "mu AS (SELECT avg(rating) AS mu FROM valid),",
             "bu0 AS (SELECT DISTINCT user_id, 0.0::DOUBLE AS bu FROM valid),"]
    for e in range(1, epochs + 1):
        parts.append(
            f"bi{e} AS (SELECT v.item_id, sum(v.rating - mu.mu - b.bu) / ({reg_item} + count(*)) AS bi "
            f"FROM valid v JOIN bu{e - 1} b USING (user_id), mu GROUP BY v.item_id),")
        parts.append(
            f"bu{e} AS (SELECT v.user_id, sum(v.rating - mu.mu - b.bi) / ({reg_user} + count(*)) AS bu "
            f"FROM valid v JOIN bi{e} b USING (item_id), mu GROUP BY v.user_id),")
    parts[-1] = parts[-1].rstrip(",")
    return "\n".join(parts) + "\n"
