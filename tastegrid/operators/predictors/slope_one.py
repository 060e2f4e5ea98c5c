"""Slope One: the user's mean plus the mean deviation between the item and the user's items.

``dev(i, j)`` is the mean of ``r_vi - r_vj`` over users who rated both.  Each
user's ratings are paired inside the user's own row and averaged by item pair,
partly before the shuffle, so a task sends each pair of items at most once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.common import PART, cut_lineage, of_part, with_part
from tastegrid.operators.predictors.base import RatingModel, part_moments


def item_deviations(train: DataFrame) -> DataFrame:
    """(part, i, j, dev) for every two items with a common rater."""
    rated = train.groupBy(PART, "user_id").agg(F.collect_list(F.struct("item_id", "rating")).alias("rated"))
    pairs = rated.select(PART, "rated", F.explode("rated").alias("a")).select(PART, "a", F.explode("rated").alias("b"))
    return pairs.where("a.item_id <> b.item_id").groupBy(
        PART, F.col("a.item_id").alias("i"), F.col("b.item_id").alias("j")).agg(
        F.avg(F.col("a.rating") - F.col("b.rating")).alias("dev"))


@dataclass
class SlopeOneModel(RatingModel):
    means: list[float]
    train: DataFrame
    dev: DataFrame  # part, i, j, dev

    def estimate(self, pairs: DataFrame) -> DataFrame:
        rated = self.train.select(PART, "user_id", F.col("item_id").alias("j"))
        req = pairs.select(PART, "user_id", "item_id").where(
            F.col("user_id").isNotNull() & F.col("item_id").isNotNull()).distinct().withColumn("i", F.col("item_id"))
        contrib = req.join(rated, [PART, "user_id"]).where(F.col("i") != F.col("j")).join(self.dev, [PART, "i", "j"])
        avg_dev = contrib.groupBy(PART, "user_id", "item_id").agg(F.avg("dev").alias("_dev"))
        means = self.train.groupBy(PART, "user_id").agg(F.avg("rating").alias("_mu_u"))
        ik = self.train.select(PART, "item_id").distinct().withColumn("_ik", F.lit(True))
        p = (pairs.join(avg_dev, [PART, "user_id", "item_id"], "left").join(means, [PART, "user_id"], "left")
             .join(ik, [PART, "item_id"], "left"))
        known = F.col("_mu_u").isNotNull() & F.col("_ik").isNotNull()
        raw = F.when(known, F.col("_mu_u") + F.coalesce("_dev", F.lit(0.0))).otherwise(of_part(self.means))
        return p.withColumn("_raw", raw).drop("_dev", "_mu_u", "_ik")


def fit_slope_one(train: DataFrame) -> SlopeOneModel:
    train = cut_lineage(with_part(train).select(PART, "user_id", "item_id", "rating"))
    return SlopeOneModel(part_moments(train)[0], train, cut_lineage(item_deviations(train)))
