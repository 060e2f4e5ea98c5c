"""Distributions of ratings and of per-user / per-restaurant means, and linear trends.

Every result is a small table (one row per value, bin or side), so the final
steps that relate rows to each other (totals, least-squares lines) run over
tables whose size is bounded by the rating scale, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastegrid.functions.columns import round_half_even, round_to_int
from tastegrid.operators.common import attach_scalars
from tastegrid.operators.profiles import item_stats, user_stats, users_with_ratings


def _totals(v: DataFrame) -> DataFrame:
    """One row: n_users (users with a valid rating) and n_ratings."""
    return v.agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_ratings"))


def rounded_histogram(v: DataFrame) -> DataFrame:
    """Ratings per half-even integer value, 10 counted as 9."""
    value = round_to_int("rating")
    value = F.when(value == 10, F.lit(9)).otherwise(value)
    return v.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("ratings"))


def interval_histogram(v: DataFrame, width: float = 2.0, low: float = -10.0, bins: int = 10) -> DataFrame:
    """Counts in [low, low+width), ..., the last bin also holding the top of the scale.

    Empty bins appear with zero counts.  ``pct_of_users`` divides by the number
    of users (not ratings) and so need not sum to 100; ``share`` divides by all
    valid ratings.
    """
    idx = F.least(F.floor((F.col("rating") - F.lit(low)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = v.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("ratings"))
    spark = v.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    full = all_bins.join(counts, "bin", "left").fillna(0, subset=["ratings"])
    full = attach_scalars(full, _totals(v))
    lower = F.lit(low) + F.col("bin") * F.lit(width)
    upper = F.when(F.col("bin") == bins - 1, lower + F.lit(width) + F.lit(1.0)).otherwise(lower + F.lit(width))
    return full.select(
        lower.cast("double").alias("lower"), upper.cast("double").alias("upper"),
        F.col("ratings").cast("bigint").alias("ratings"),
        (F.lit(100.0) * F.col("ratings") / F.col("n_users")).alias("pct_of_users"),
        (F.col("ratings") / F.col("n_ratings")).alias("share"))


def item_interval_counts(v: DataFrame, max_item: int = 25, width: float = 5.0, low: float = -10.0) -> DataFrame:
    """Per restaurant (id <= max_item), counts in right-closed bins (low, low+width], ...

    A rating equal to ``low`` lies in no bin and is not counted; empty bins
    give no row.
    """
    idx = (F.ceil((F.col("rating") - F.lit(low)) / F.lit(width)) - 1).cast("int")
    binned = v.where(F.col("item_id") <= max_item).withColumn("bin", idx).where(F.col("bin") >= 0)
    counts = binned.groupBy("item_id", "bin").agg(F.count(F.lit(1)).alias("ratings"))
    lower = F.lit(low) + F.col("bin") * F.lit(width)
    return counts.select("item_id", lower.cast("double").alias("lower"),
                         (lower + F.lit(width)).cast("double").alias("upper"), "ratings")


def rating_frequencies(v: DataFrame, digits: int = 1) -> DataFrame:
    counts = v.groupBy(round_half_even("rating", digits).alias("value")).agg(F.count(F.lit(1)).alias("ratings"))
    full = attach_scalars(counts, _totals(v))
    return full.select("value", "ratings",
                       (F.col("ratings") / F.col("n_users")).alias("per_user"),
                       (F.col("ratings") / F.col("n_ratings")).alias("share"))


def users_per_rating(v: DataFrame, digits: int = 1) -> DataFrame:
    pairs = v.select(round_half_even("rating", digits).alias("value"), "user_id").distinct()
    return pairs.groupBy("value").agg(F.count(F.lit(1)).alias("users"))


def user_mean_histogram(v: DataFrame) -> DataFrame:
    means = v.groupBy("user_id").agg(F.avg("rating").alias("m"))
    return means.groupBy(round_to_int("m").alias("mean_value")).agg(F.count(F.lit(1)).alias("users"))


def item_mean_histogram(v: DataFrame) -> DataFrame:
    means = v.groupBy("item_id").agg(F.avg("rating").alias("m"))
    return means.groupBy(round_to_int("m").alias("mean_value")).agg(F.count(F.lit(1)).alias("items"))


def _sign_shares(means: DataFrame, count_name: str) -> DataFrame:
    agg = means.agg(F.count_if(F.col("m") >= 0).alias("nn"), F.count_if(F.col("m") < 0).alias("neg"),
                    F.count(F.lit(1)).alias("total"))
    rows = agg.select(F.expr("stack(2, 'non_negative', nn, 'negative', neg) AS (side, n)"), "total")
    return rows.select(
        "side", F.col("n").cast("bigint").alias(count_name),
        F.when(F.col("total") > 0, round_half_even(F.lit(100.0) * F.col("n") / F.col("total"), 1))
        .alias("percent"))


def user_sign_shares(v: DataFrame) -> DataFrame:
    """Users with mean >= 0 and < 0, with percentages to one decimal."""
    return _sign_shares(v.groupBy("user_id").agg(F.avg("rating").alias("m")), "users")


def item_sign_shares(v: DataFrame) -> DataFrame:
    return _sign_shares(v.groupBy("item_id").agg(F.avg("rating").alias("m")), "items")


def visits_by_item_mean(v: DataFrame) -> DataFrame:
    stats = item_stats(v)
    return stats.groupBy(round_to_int("mean_rating").alias("mean_value")).agg(
        F.count(F.lit(1)).alias("items"), F.avg("ratings").alias("avg_ratings"))


def mean_by_mode(v: DataFrame) -> DataFrame:
    """Average user mean per user mode (means and modes paired by user_id)."""
    return user_stats(v).groupBy("mode_rating").agg(
        F.count(F.lit(1)).alias("users"), F.avg("mean_rating").alias("avg_user_mean"))


def mode_by_mean(v: DataFrame) -> DataFrame:
    return user_stats(v).groupBy(round_to_int("mean_rating").alias("mean_value")).agg(
        F.count(F.lit(1)).alias("users"), F.avg("mode_rating").alias("avg_user_mode"))


def linear_trend(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Unweighted least-squares line over the points, with fitted values.

    slope and intercept are NULL when every x is equal.  ``points`` is a small
    summary table (one row per value), so the global aggregate is cheap.
    """
    line = points.agg(F.regr_slope(F.col(y), F.col(x)).alias("slope"),
                      F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
                      F.var_pop(F.col(x)).alias("_vx"))
    line = line.select(F.when(F.col("_vx") > 0, F.col("slope")).alias("slope"),
                       F.when(F.col("_vx") > 0, F.col("intercept")).alias("intercept"))
    out = attach_scalars(points, line)
    return out.withColumn("fitted", F.col("intercept") + F.col("slope") * F.col(x))


def mean_by_mode_trend(v: DataFrame) -> DataFrame:
    pts = mean_by_mode(v).select(F.col("mode_rating").cast("double").alias("x"),
                                 F.col("avg_user_mean").cast("double").alias("y"))
    return linear_trend(pts).select("x", "y", "fitted", "slope", "intercept")


def mode_by_mean_trend(v: DataFrame) -> DataFrame:
    pts = mode_by_mean(v).select(F.col("mean_value").cast("double").alias("x"),
                                 F.col("avg_user_mode").cast("double").alias("y"))
    return linear_trend(pts).select("x", "y", "fitted", "slope", "intercept")


def frequency_users_trend(v: DataFrame, digits: int = 1) -> DataFrame:
    """Per one-decimal value: x = distinct users giving it, y = its count per user."""
    freq = rating_frequencies(v, digits).select("value", "per_user")
    users = users_per_rating(v, digits)
    pts = freq.join(users, "value").select("value", F.col("users").cast("double").alias("x"),
                                          F.col("per_user").cast("double").alias("y"))
    return linear_trend(pts).select("value", "x", "y", "fitted", "slope", "intercept")
