"""User-based k-nearest-neighbour predictors on mean-squared-difference similarity.

For a request (u, i) the neighbours are the k users most similar to u
*among those who rated i*, with similarity above 0 (ties by lower id).  They
are found per requested user on tiles (see ``similarity``), once for all four
variants:

- basic:    sum(s * r_vi) / sum(s); mu without neighbours
- means:    mu_u + sum(s * (r_vi - mu_v)) / sum(s); mu_u without neighbours
- zscore:   mu_u + sd_u * sum(s * (r_vi - mu_v) / sd_v) / sum(s), population
            deviations, the global one standing in for 0; mu_u without neighbours
- baseline: b_ui + sum(s * (r_vi - b_vi)) / sum(s); b_ui without neighbours

An unknown side gives mu (basic, means, zscore) or b_ui with 0 for that side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.common import PART, attach_scalars, catalogue_array, cut_lineage, of_part, with_part
from tastegrid.operators.predictors.base import RatingModel, part_moments
from tastegrid.operators.predictors.baseline import BaselineModel, fit_baseline
from tastegrid.operators.similarity import item_neighbours, sparse_vectors

#: What each variant needs to know of a neighbour besides the rating.
NUMBERS = {"basic": (), "means": ("mu_u",), "zscore": ("mu_u", "sd_u"), "baseline": ("bu",)}
KINDS = tuple(NUMBERS)


@dataclass
class KnnModel(RatingModel):
    kind: str
    means: list[float]
    train: DataFrame
    items: DataFrame
    stats: DataFrame  # part, user_id, mu_u, sd_u
    baseline: BaselineModel | None
    k: int = 40

    def neighbours(self, pairs: DataFrame, kinds: Sequence[str]) -> DataFrame:
        """(part, user_id, item_id, rank, neighbour_id, similarity) for the known pairs, and what each of ``kinds`` averages."""
        cat = catalogue_array(self.items).select("catalogue")
        known_items = self.train.select(PART, "item_id").distinct()
        req = (with_part(pairs).select(PART, "user_id", "item_id").where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())
               .join(self.stats.select(PART, "user_id"), [PART, "user_id"], "left_semi")
               .join(known_items, [PART, "item_id"], "left_semi").distinct())
        req = attach_scalars(req, cat).select(
            PART, "user_id", (F.array_position("catalogue", F.col("item_id")) - 1).cast("int").alias("idx"))
        per_user = req.groupBy(PART, "user_id").agg(F.collect_set("idx").alias("req"))
        users, numbers = self.stats, list(dict.fromkeys(n for kind in kinds for n in NUMBERS[kind]))
        if "bu" in numbers:
            users = users.join(self.baseline.user_bias, [PART, "user_id"])
        vecs = cut_lineage(sparse_vectors(self.train, self.items).join(users.select(PART, "user_id", *numbers), [PART, "user_id"]))
        found = item_neighbours(vecs.join(per_user, [PART, "user_id"]), vecs, "msd", self.k, terms=("val", *numbers))
        found = attach_scalars(found, cat).withColumn(
            "item_id", F.element_at("catalogue", F.col("req_idx") + 1)).drop("catalogue", "req_idx")
        return self.with_forms(found, kinds).drop("val", *numbers)

    def with_forms(self, found: DataFrame, kinds: Sequence[str]) -> DataFrame:
        """Neighbours with the form of their rating ``val`` that each of ``kinds`` averages."""
        rating = F.col("val")
        forms = {"basic": rating, "means": rating - F.col("mu_u"), "zscore": (rating - F.col("mu_u")) / F.col("sd_u"),
                 "baseline": rating - (of_part(self.means) + F.col("bu") + F.col("bi"))}
        if "baseline" in kinds:
            found = found.join(self.baseline.item_bias, [PART, "item_id"])
        return found.withColumns({k: forms[k] for k in kinds}).drop("bi")

    def estimate(self, pairs: DataFrame) -> DataFrame:
        agg = self.neighbours(pairs, [self.kind]).groupBy(PART, "user_id", "item_id").agg(
            (F.sum(F.col("similarity") * F.col(self.kind)) / F.sum("similarity")).alias("_nb"))
        ik = self.train.select(PART, "item_id").distinct().withColumn("_ik", F.lit(1))
        p = (pairs.join(agg, [PART, "user_id", "item_id"], "left").join(self.stats, [PART, "user_id"], "left")
             .join(ik, [PART, "item_id"], "left"))
        known = F.col("mu_u").isNotNull() & F.col("_ik").isNotNull()
        mu, nb = of_part(self.means), F.coalesce("_nb", F.lit(0.0))
        if self.kind == "basic":
            raw = F.coalesce("_nb", mu)
        elif self.kind == "means":
            raw = F.when(known, F.col("mu_u") + nb).otherwise(mu)
        elif self.kind == "zscore":
            raw = F.when(known, F.col("mu_u") + F.col("sd_u") * nb).otherwise(mu)
        else:
            p, raw = self.baseline.with_estimate(p, "b_ui"), F.col("b_ui") + nb
        return p.withColumn("_raw", raw).drop("_nb", "mu_u", "sd_u", "_ik", "b_ui")


def fit_knn(train: DataFrame, items: DataFrame, kind: str = "basic", k: int = 40) -> KnnModel:
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}")
    train = cut_lineage(with_part(train).select(PART, "user_id", "item_id", "rating"))
    means, deviations = part_moments(train)
    # A user whose ratings are all equal gets the deviation of all ratings.
    stats = cut_lineage(train.groupBy(PART, "user_id").agg(F.avg("rating").alias("mu_u"), F.stddev_pop("rating").alias("_sd")).select(
        PART, "user_id", "mu_u", F.when(F.col("_sd") > 0, F.col("_sd")).otherwise(of_part([d or 1.0 for d in deviations])).alias("sd_u")))
    return KnnModel(kind, means, train, items, stats, fit_baseline(train) if kind == "baseline" else None, k)
