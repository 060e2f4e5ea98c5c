"""Profiles of users, restaurants and the rating distribution.

All functions take the canonical valid ratings ``v = (user_id, item_id,
rating)``.  Per-user groups are bounded by the catalogue size (one valid
rating per restaurant); per-restaurant groups are not (one restaurant may
hold a large share of all ratings), so restaurant-level statistics use
aggregates that combine map-side or are computed from per-value counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.functions.columns import round_half_even, round_to_int
from tastegrid.operators.common import attach_scalars, item_count

# Share of users (68,000 of 73,421) that makes a restaurant "frequent".
FREQUENT_ITEM_NUMERATOR = 68000
FREQUENT_ITEM_DENOMINATOR = 73421
FREQUENT_USER_MORE_THAN = 90


# ---------------------------------------------------------------- per key


def user_stats(v: DataFrame) -> DataFrame:
    """Count, mean, sample deviation and integer mode per user, in one aggregation."""
    return v.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("std_rating"),
        F.mode(round_to_int("rating"), True).alias("mode_rating"),
    )


def item_stats(v: DataFrame) -> DataFrame:
    """Count, mean and sample deviation per restaurant (partial aggregation, skew-safe)."""
    return v.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("std_rating"),
    )


def user_means(v: DataFrame) -> DataFrame:
    return v.groupBy("user_id").agg(F.avg("rating").alias("mean_rating"))


def item_means(v: DataFrame) -> DataFrame:
    return v.groupBy("item_id").agg(F.avg("rating").alias("mean_rating"))


def user_counts(v: DataFrame) -> DataFrame:
    return v.groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings"))


def item_counts(v: DataFrame) -> DataFrame:
    return v.groupBy("item_id").agg(F.count(F.lit(1)).alias("ratings"))


def user_stddev(v: DataFrame) -> DataFrame:
    return v.groupBy("user_id").agg(F.stddev_samp("rating").alias("std_rating"))


def item_stddev(v: DataFrame) -> DataFrame:
    return v.groupBy("item_id").agg(F.stddev_samp("rating").alias("std_rating"))


def user_modes(v: DataFrame) -> DataFrame:
    """Commonest integer-rounded rating per user; the smallest wins ties."""
    return v.groupBy("user_id").agg(F.mode(round_to_int("rating"), True).alias("mode_rating"))


def value_counts(v: DataFrame, key: str, value) -> DataFrame:
    """Rows per (key, value); the first step of skew-safe medians and modes."""
    return v.groupBy(key, value.alias("value")).agg(F.count(F.lit(1)).alias("n"))


def item_modes(v: DataFrame) -> DataFrame:
    """All tied most-common integer-rounded ratings per restaurant."""
    counts = value_counts(v, "item_id", round_to_int("rating"))
    # One window row per (restaurant, distinct value): bounded by the rating scale.
    top = counts.withColumn("top", F.max("n").over(Window.partitionBy("item_id")))
    return top.where(F.col("n") == F.col("top")).select(
        "item_id", F.col("value").cast("int").alias("mode_rating"), F.col("n").alias("ratings"))


def item_medians(v: DataFrame) -> DataFrame:
    """Exact interpolated median per restaurant.

    Ratings are first counted per (restaurant, value); the median is then read
    off cumulative counts.  A restaurant holding a huge share of the ratings
    costs one row per distinct value, never a gathered list of its ratings.
    """
    counts = value_counts(v, "item_id", F.col("rating"))
    w = Window.partitionBy("item_id")
    cum = (counts
           .withColumn("cum", F.sum("n").over(w.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("total", F.sum("n").over(w)))
    k_low = F.floor((F.col("total") + 1) / 2)
    k_high = F.floor(F.col("total") / 2) + 1
    return cum.groupBy("item_id").agg(
        ((F.min(F.when(F.col("cum") >= k_low, F.col("value")))
          + F.min(F.when(F.col("cum") >= k_high, F.col("value")))) / 2).alias("median_rating"))


def approx_item_medians(v: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median per restaurant from a mergeable quantile sketch (rank error 1/accuracy)."""
    return v.groupBy("item_id").agg(
        F.percentile_approx("rating", 0.5, accuracy).cast("double").alias("median_rating"))


def approx_item_raters(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per restaurant id over the raw log (HyperLogLog++)."""
    return raw.groupBy("item_id").agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("raters"))


def with_user_mean(v: DataFrame) -> DataFrame:
    """Each valid rating with its user's mean and its distance from it.

    The window is partitioned by user; a user's valid ratings are bounded by
    the catalogue, so no window partition grows with the data.
    """
    m = F.avg("rating").over(Window.partitionBy("user_id"))
    return v.withColumn("user_mean", m).withColumn("deviation", F.col("rating") - F.col("user_mean")).select(
        "user_id", "item_id", "rating", "user_mean", "deviation")


def item_rater_means(v: DataFrame) -> DataFrame:
    """Per restaurant, the mean of its raters' own means."""
    return with_user_mean(v).groupBy("item_id").agg(F.avg("user_mean").alias("rater_mean"))


def user_profile(v: DataFrame) -> DataFrame:
    return user_stats(v).select("user_id", "ratings", "mean_rating", "std_rating", "mode_rating")


def item_profile(v: DataFrame) -> DataFrame:
    """Per restaurant count, mean, deviation and rank by mean (1 = lowest, ties by id).

    The ranking window runs over the per-restaurant table, one row per
    catalogue entry.
    """
    stats = item_stats(v)
    return stats.withColumn("mean_rank", F.row_number().over(Window.orderBy("mean_rating", "item_id")))


# ---------------------------------------------------------------- selections


def users_with_ratings(v: DataFrame) -> DataFrame:
    return v.agg(F.count_distinct("user_id").alias("n_users"))


def frequent_users(v: DataFrame, more_than: int = FREQUENT_USER_MORE_THAN) -> DataFrame:
    return user_counts(v).where(F.col("ratings") > more_than)


def frequent_item_threshold(v: DataFrame) -> DataFrame:
    """One row: threshold = floor(n * 68000 / 73421), n the users with a valid rating."""
    return users_with_ratings(v).select(
        F.floor(F.col("n_users") * FREQUENT_ITEM_NUMERATOR / FREQUENT_ITEM_DENOMINATOR).cast("bigint")
        .alias("threshold"))


def frequent_items(v: DataFrame) -> DataFrame:
    counts = item_counts(v)
    return attach_scalars(counts, frequent_item_threshold(v)).where(
        F.col("ratings") > F.col("threshold")).drop("threshold")


def _of_frequent_users(v: DataFrame, more_than: int) -> DataFrame:
    """The ratings of frequent users.

    Ratings are counted beside each of their user's ratings, so ``v`` is worked out once, not again for its counts.
    """
    counted = v.withColumn("_ratings", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
    return counted.where(F.col("_ratings") > more_than).drop("_ratings")


def dense_core(v: DataFrame, user_more_than: int = FREQUENT_USER_MORE_THAN) -> DataFrame:
    """Valid ratings of frequent users on frequent restaurants; both counts over all of ``v``."""
    return (_of_frequent_users(v, user_more_than)
            .join(frequent_items(v).select("item_id"), "item_id", "left_semi")
            .select("user_id", "item_id", "rating"))


def comparison_core(v: DataFrame, user_more_than: int = FREQUENT_USER_MORE_THAN) -> DataFrame:
    """Valid ratings of frequent users, on the restaurants that are frequent among those users alone."""
    theirs = _of_frequent_users(v, user_more_than)
    return theirs.join(frequent_items(theirs).select("item_id"), "item_id", "left_semi").select("user_id", "item_id", "rating")


def complete_users(v: DataFrame, items: DataFrame) -> DataFrame:
    """Users with a valid rating for every catalogue restaurant."""
    counts = attach_scalars(user_counts(v), item_count(items))
    return counts.where(F.col("ratings") == F.col("n_items")).select("user_id")


def completeness_counts(v: DataFrame, items: DataFrame) -> DataFrame:
    counts = attach_scalars(user_counts(v), item_count(items))
    agg = counts.agg(F.count_if(F.col("ratings") == F.col("n_items")).alias("t"),
                     F.count_if(F.col("ratings") != F.col("n_items")).alias("f"))
    return agg.select(F.expr("stack(2, true, t, false, f) AS (complete, users)")).select(
        "complete", F.col("users").cast("bigint"))


def sign_cohort(v: DataFrame) -> DataFrame:
    """Users with a positive or negative mean; a mean of exactly 0 is in neither."""
    m = user_means(v).where(F.col("mean_rating") != 0)
    return m.withColumn("cohort", F.when(F.col("mean_rating") > 0, "positive").otherwise("negative"))


def cohort_users(v: DataFrame, sign: str = "positive") -> DataFrame:
    if sign not in ("positive", "negative"):
        raise ValueError("sign must be 'positive' or 'negative'")
    return sign_cohort(v).where(F.col("cohort") == sign).select("user_id", "mean_rating")


def top_mean_users(v: DataFrame, n: int = 4) -> DataFrame:
    """The n highest-mean users of the positive cohort; ties prefer the higher id.

    A top-n: each task keeps its own n best before one small merge.
    """
    top = cohort_users(v, "positive").orderBy(F.desc("mean_rating"), F.desc("user_id")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("mean_rating"), F.desc("user_id"))).alias("rank"),
        "user_id", "mean_rating")


def dataset_shape(v: DataFrame) -> DataFrame:
    """Ratings, users and restaurants of all of ``v`` and of its dense core, from the counts per user and per restaurant."""
    def shape(df: DataFrame, scope: str) -> DataFrame:
        users = user_counts(df).agg(F.coalesce(F.sum("ratings"), F.lit(0)).alias("ratings"), F.count("user_id").alias("users"))
        return attach_scalars(users, item_counts(df).agg(F.count("item_id").alias("items"))).select(
            F.lit(scope).alias("scope"), "ratings", "users", "items")
    return shape(v, "all").unionByName(shape(dense_core(v), "dense_core"))
