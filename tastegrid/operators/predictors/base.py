"""Shared pieces of the predictors: the model protocol and the mean of the training ratings.

Training ratings may come in parts (see ``common.with_part``), such as the folds of a
cross-validation.  One fit then holds a model for each part, found by the same Spark jobs, and a pair
is scored by its part's model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.columns import clip_to_scale
from tastegrid.operators.common import PART, with_part


class RatingModel:
    """A fitted predictor; ``means`` holds each part's mean training rating."""

    means: list[float]

    @property
    def mu(self) -> float:
        """The mean training rating of the first, usually the only, part."""
        return self.means[0]

    def estimate(self, pairs: DataFrame) -> DataFrame:  # pragma: no cover - interface
        """``pairs`` (part, user_id, item_id) with the unclipped estimate ``_raw``."""
        raise NotImplementedError

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` with ``prediction``, clipped to the scale."""
        scored = self.estimate(with_part(pairs)).withColumn("prediction", clip_to_scale(F.col("_raw"))).drop("_raw")
        return scored if PART in pairs.columns else scored.drop(PART)


def part_moments(train: DataFrame) -> tuple[list[float], list[float]]:
    """Mean and population deviation of each part's ratings, in order: two numbers per part to Spark's driver."""
    rows = train.groupBy(PART).agg(F.avg("rating"), F.stddev_pop("rating")).orderBy(PART).collect()
    if not rows:
        raise ValueError("no training ratings")
    found = {r[0]: (float(r[1]), float(r[2])) for r in rows}
    values = [found.get(p, (0.0, 0.0)) for p in range(max(found) + 1)]
    return [m for m, _ in values], [d for _, d in values]
