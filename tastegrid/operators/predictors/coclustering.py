"""Co-clustering predictor and the normal-distribution predictor."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.columns import split_hash
from tastegrid.operators.common import PART, cut_lineage, of_part, with_part
from tastegrid.operators.predictors.base import RatingModel, part_moments
from tastegrid.operators.predictors.user_rows import user_rows

#: Summed errors closer than this count as equal; the lowest cluster then wins.
TIE = 1e-9


@dataclass
class CoClusteringModel(RatingModel):
    """prediction = cocluster mean + (mu_u - user-cluster mean) + (mu_i - item-cluster mean)."""

    means: list[float]
    users: DataFrame   # part, user_id, cu, mu_u
    items: DataFrame   # part, item_id, ci, mu_i
    offsets: np.ndarray  # by part, cu and ci: the cocluster's mean less those of both clusters

    def with_clusters(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with cu, mu_u, ci and mu_i, null for an unknown side."""
        return pairs.join(self.users, [PART, "user_id"], "left").join(self.items, [PART, "item_id"], "left")

    def estimate(self, pairs: DataFrame) -> DataFrame:
        _, user_k, item_k = self.offsets.shape
        flat = F.array(*(F.lit(float(x)) for x in self.offsets.ravel()))
        offset = F.element_at(flat, (F.col(PART) * user_k + F.col("cu")) * item_k + F.col("ci") + 1)
        raw = F.coalesce(F.col("mu_u") + F.col("mu_i") + offset, of_part(self.means))
        return self.with_clusters(pairs).withColumn("_raw", raw).drop("cu", "ci", "mu_u", "mu_i")


def _offsets(totals: np.ndarray, counts: np.ndarray, mu: np.ndarray) -> np.ndarray:
    """Cocluster means less those of their user and item clusters, from sums by part, cu and ci; an empty cluster has mean mu."""
    def mean(axes):
        s, n = (x.sum(axis=axes, keepdims=True) if axes else x for x in (totals, counts))
        return np.where(n > 0, s / np.maximum(n, 1), mu[:, None, None])
    return mean(()) - mean((2,)) - mean((1,))


def _least(errors: np.ndarray) -> np.ndarray:
    """The place of each row's least error, the first of those that tie."""
    return np.argmax(errors <= errors.min(axis=1, keepdims=True) + TIE, axis=1)


def fit_co_clustering(train: DataFrame, user_k: int = 3, item_k: int = 3, epochs: int = 20, seed: int = 0,
                      user_start: Column | None = None, item_start: Column | None = None) -> CoClusteringModel:
    """Alternating reassignment of users and items to the cluster with the least squared error.

    Each epoch takes the cluster means, moves every user to the best user cluster, then every item to
    the best item cluster given the users' new clusters.  The estimate of a rating under clusters
    (cu, ci) is the model's; an empty cluster's mean is mu.  Starting clusters are columns made from
    the ids, by default a seeded hash.  A user's cluster follows from the items' clusters and the means,
    so an epoch is one pass over the users' rows, and what it adds up per item and user cluster also gives the next means.
    """
    train = with_part(train).select(PART, "user_id", "item_id", "rating")
    start = lambda given, seed, key, k: (F.pmod(split_hash(seed, key), F.lit(k)) if given is None else given).cast("int").alias("start")
    means = part_moments(train)[0]
    mu, data = np.array(means), user_rows(train, start(user_start, seed, "user_id", user_k))
    first = data.items({"place": np.arange(len(data.part))}).select("place", start(item_start, seed + 1, "item_id", item_k)).collect()
    ci = np.array([c for _, c in sorted(first)])
    own = lambda r: r.per_user(r.value) / r.sizes

    def summed(find):
        """By item and user cluster: number of ratings, their sum, and the sum of what they lie above their users' means."""
        def numbers(batch, r):
            cu, above = find(batch, r)[r.user], r.value - own(r)[r.user]
            out = np.zeros((len(cu), 3 * user_k))
            for i, x in enumerate((np.ones(len(cu)), r.value, above)):
                out[np.arange(len(cu)), i * user_k + cu] = x
            return out
        return data.sums(numbers, 3 * user_k).reshape(-1, 3, user_k).transpose(1, 0, 2)

    def offsets(n, s):
        counts, totals = np.zeros((2, len(mu), item_k, user_k))
        np.add.at(counts, (data.part, ci), n)
        np.add.at(totals, (data.part, ci), s)
        return _offsets(totals.transpose(0, 2, 1), counts.transpose(0, 2, 1), mu)

    def nearest(d, ci):
        """Users' best clusters under the offsets ``d`` and item clusters ``ci``."""
        def find(batch, r):
            above, at = r.value - own(r)[r.user] - data_mean[r.slot], r.user * item_k + ci[r.slot]
            n, a = (np.bincount(at, w, len(r.sizes) * item_k).reshape(-1, 1, item_k) for w in (None, above))
            shift = d[r.part]
            return _least((n * shift ** 2 - 2 * a * shift).sum(axis=2))
        return find

    data_mean = data.mean
    find = lambda batch, r: batch.column(3).to_numpy()
    n, s, above = summed(find)
    d = offsets(n, s)
    for _ in range(epochs):
        find = nearest(d, ci)
        n, s, above = summed(find)
        shift = d.transpose(0, 2, 1)[data.part]  # by item, item cluster and user cluster
        a = above - n * data.mean[:, None]
        ci = _least((n[:, None] * shift ** 2 - 2 * a[:, None] * shift).sum(axis=2))
        d = offsets(n, s)
    users = cut_lineage(data.users(lambda batch, r: [find(batch, r).astype(np.int32), own(r)], "cu int, mu_u double"))
    return CoClusteringModel(means, users, data.items({"ci": ci.astype(np.int32), "mu_i": data.mean}), d)


@dataclass
class NormalModel(RatingModel):
    """Draws from N(mu, sigma^2), sigma the population deviation of the training ratings.

    Each draw is a Box-Muller transform of two hashes of (seed, key columns),
    so a request always gets the same draw on any partitioning.
    """

    means: list[float]
    deviations: list[float]
    seed: int = 0
    keys: tuple = ("user_id", "item_id")

    def estimate(self, pairs: DataFrame) -> DataFrame:
        u1 = (split_hash(self.seed, *self.keys) + F.lit(1)) / F.lit(float(2**32) + 1.0)
        u2 = (split_hash(self.seed + 7919, *self.keys) + F.lit(1)) / F.lit(float(2**32) + 1.0)
        z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * 3.141592653589793) * u2)
        return pairs.withColumn("_raw", of_part(self.means) + of_part(self.deviations) * z)


def fit_normal(train: DataFrame, seed: int = 0, keys: tuple = ("user_id", "item_id")) -> NormalModel:
    return NormalModel(*part_moments(with_part(train)), seed, keys)
