"""Validating the raw rating log.

The log is dirty: NULL, NaN, the unrated marker 99 and out-of-scale values,
ratings of unknown users or restaurants, exact repeats, and pairs re-rated
later.  ``valid_ratings`` is the canonical frame every profile, model and
imputer starts from: one rating per (user_id, item_id), the latest
``rated_at`` winning and the higher rating breaking ties.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.columns import SCALE_MAX, SCALE_MIN, UNRATED_MARKER, is_valid_rating

REASONS = ("null", "nan", "unrated", "out_of_scale", "unknown_user", "unknown_item",
           "valid", "superseded", "duplicate")

# So many rows of the log are sorted and aggregated in one task, about.
ROWS_PER_TASK = 500_000


def _dealt_by_user(ratings: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both frames dealt by user over so many tasks that each gets about ``ROWS_PER_TASK`` rows of the log.

    Ratings compress to a few bytes, so partitions sized by their bytes hold millions of rows, which
    take gigabytes once they are sorted.  What follows per user or pair needs no other shuffle.  A log
    that fits one task stays as it is.
    """
    tasks = math.ceil(ratings.count() / ROWS_PER_TASK)
    if tasks <= 1:
        return ratings, users
    tasks = max(tasks, ratings.sparkSession.sparkContext.defaultParallelism)
    return ratings.repartition(tasks, "user_id"), users.repartition(tasks, "user_id")


def _flag_known(df: DataFrame, ids: DataFrame, key: str, flag: str) -> DataFrame:
    """Left-join a boolean ``flag`` that is true when ``key`` is among ``ids``.

    The id table is de-duplicated first so the join never fans out.  Catalyst
    broadcasts it when its estimated size is small and shuffles otherwise.
    """
    marks = ids.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(marks, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def passing_ratings(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Rows with a usable value whose user and restaurant are registered."""
    ratings, users = _dealt_by_user(ratings, users.select("user_id"))
    return (ratings.where(is_valid_rating("rating"))
            .join(items.select("item_id"), "item_id", "left_semi")
            .join(users.distinct(), "user_id"))  # a semi-join would be moved before the dealing


def latest_per_pair(passing: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): latest rated_at, then the higher rating.

    A single aggregation keyed by the pair.  Its partial (map-side) step folds
    repeated rows before the shuffle, so even a pair repeated millions of times
    costs one row per task.
    """
    best = passing.groupBy("user_id", "item_id").agg(F.max(F.struct("rated_at", "rating")).alias("w"))
    return best.select(
        "user_id", "item_id",
        F.col("w.rating").cast("double").alias("rating"),
        F.col("w.rated_at").alias("rated_at"),
    )


def valid_ratings(ratings: DataFrame, users: DataFrame, items: DataFrame, keep_time: bool = False) -> DataFrame:
    """The canonical ratings frame ``(user_id, item_id, rating double)``."""
    v = latest_per_pair(passing_ratings(ratings, users, items))
    return v if keep_time else v.drop("rated_at")


def classify_rating_log(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Give every row of the log exactly one reason.

    Rejected rows get the first failing check: null, nan, unrated (99),
    out_of_scale, unknown_user, unknown_item.  Rows passing all checks compete
    per pair: the winner is 'valid', exact copies of it 'duplicate', the rest
    'superseded'.  The four input columns are returned unchanged.
    """
    ratings, users = _dealt_by_user(ratings, users.select("user_id"))
    flagged = _flag_known(_flag_known(ratings, users, "user_id", "_ku"), items, "item_id", "_ki")
    r = F.col("rating")
    reason = (F.when(r.isNull(), "null")
              .when(F.isnan(r), "nan")
              .when(r == F.lit(UNRATED_MARKER), "unrated")
              .when((r < F.lit(SCALE_MIN)) | (r > F.lit(SCALE_MAX)), "out_of_scale")
              .when(~F.col("_ku"), "unknown_user")
              .when(~F.col("_ki"), "unknown_item"))
    tagged = flagged.withColumn("reason", reason)
    rejected = tagged.where(F.col("reason").isNotNull()).select("user_id", "item_id", "rating", "rated_at", "reason")

    passing = tagged.where(F.col("reason").isNull()).select("user_id", "item_id", "rating", "rated_at")
    # Identical rows are indistinguishable, so count them once and re-expand.
    copies = passing.groupBy("user_id", "item_id", "rating", "rated_at").agg(F.count(F.lit(1)).alias("copies"))
    winners = copies.groupBy("user_id", "item_id").agg(F.max(F.struct("rated_at", "rating")).alias("w"))
    judged = copies.join(winners, ["user_id", "item_id"])
    is_winner = (F.col("rated_at") == F.col("w.rated_at")) & (F.col("rating") == F.col("w.rating"))
    labels = F.when(
        is_winner,
        F.concat(F.array(F.lit("valid")), F.array_repeat(F.lit("duplicate"), (F.col("copies") - 1).cast("int"))),
    ).otherwise(F.array_repeat(F.lit("superseded"), F.col("copies").cast("int")))
    kept = judged.select("user_id", "item_id", "rating", "rated_at", F.explode(labels).alias("reason"))
    return rejected.unionByName(kept)


def write_clean_and_quarantine(classified: DataFrame, clean_path: str, quarantine_path: str,
                               mode: str = "overwrite") -> None:
    """Write the 'valid' rows as the clean table and every other row, with its reason, as the quarantine."""
    classified.where(F.col("reason") == "valid").drop("reason").write.mode(mode).parquet(clean_path)
    classified.where(F.col("reason") != "valid").write.mode(mode).parquet(quarantine_path)


def store_constraint_violations(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Ten constraint checks over the store, each with its number of offending rows."""
    flagged = _flag_known(_flag_known(ratings, users, "user_id", "_ku"), items, "item_id", "_ki")
    r = F.col("rating")
    per_row = flagged.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(r.isNull()).alias("null_rating"),
        F.count_if(r.isNotNull() & F.isnan(r)).alias("nan_rating"),
        F.count_if(r == F.lit(UNRATED_MARKER)).alias("unrated_marker"),
        F.count_if(r.isNotNull() & ~F.isnan(r) & (r != F.lit(UNRATED_MARKER))
                   & ((r < F.lit(SCALE_MIN)) | (r > F.lit(SCALE_MAX)))).alias("out_of_scale"),
        F.count_if(~F.col("_ku")).alias("orphan_user"),
        F.count_if(~F.col("_ki")).alias("orphan_item"),
    )
    distinct_rows = ratings.select("user_id", "item_id", "rating", "rated_at").distinct().agg(
        F.count(F.lit(1)).alias("n"))
    distinct_pairs = ratings.select("user_id", "item_id").distinct().agg(F.count(F.lit(1)).alias("n"))

    def dup_ids(df: DataFrame, key: str, check: str) -> DataFrame:
        return df.agg((F.count(F.lit(1)) - F.count_distinct(key)).alias("violations")).select(
            F.lit(check).alias("check"), F.col("violations").cast("bigint"))

    checks = per_row.select(F.expr(
        "stack(6, 'null_rating', null_rating, 'nan_rating', nan_rating, 'unrated_marker', unrated_marker, "
        "'out_of_scale', out_of_scale, 'orphan_user', orphan_user, 'orphan_item', orphan_item) "
        "AS (check, violations)"))
    # "rows minus distinct" checks add the row count and subtract the distinct count.
    rows_for = lambda check: per_row.select(F.lit(check).alias("check"), F.col("rows").alias("violations"))
    minus = lambda df, check: df.select(F.lit(check).alias("check"), (-F.col("n")).alias("violations"))
    exact = rows_for("exact_duplicate").unionByName(minus(distinct_rows, "exact_duplicate"))
    pairs = rows_for("repeated_pair").unionByName(minus(distinct_pairs, "repeated_pair"))
    return (checks.unionByName(exact).unionByName(pairs)
            .unionByName(dup_ids(users, "user_id", "duplicate_user_id"))
            .unionByName(dup_ids(items, "item_id", "duplicate_item_id"))
            .groupBy("check").agg(F.sum("violations").cast("bigint").alias("violations")))
