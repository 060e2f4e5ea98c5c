"""Loading the wide rating upload: a fresh ingest or an upsert into the store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.columns import parse_label_id, user_label
from tastegrid.operators.reshape import items_table, number_lines, unpivot_ratings


def ingest_wide(wide: DataFrame, label: str = "dataset", prefix: str = "restaurant",
                line_col: str = "line_no") -> dict[str, DataFrame]:
    """Users numbered by line, items by column, one rating row per rated cell.

    Returns the three tables ``users``, ``items`` and ``ratings``.  Labels are
    kept as given; every line is a user, even one that rates nothing.
    """
    numbered = number_lines(wide, line_col)
    numbered = numbered.persist()
    users = numbered.select("user_id", F.col(label).alias("user_label"))
    ratings = unpivot_ratings(numbered.drop(line_col, label), "user_id", prefix)
    return {"users": users, "items": items_table(wide, prefix), "ratings": ratings}


def latest_upload_lines(wide: DataFrame, label: str = "dataset", line_col: str = "line_no") -> DataFrame:
    """Per parsed user id, the upload line with the highest line number.

    Lines without a digit run, with a NULL label or with id 0 are skipped.
    """
    keyed = wide.withColumn("user_id", parse_label_id(label)).where(
        F.col("user_id").isNotNull() & (F.col("user_id") != 0))
    cols = [c for c in keyed.columns if c not in ("user_id",)]
    best = keyed.groupBy("user_id").agg(F.max_by(F.struct(*cols), F.col(line_col)).alias("line"))
    return best.select("user_id", "line.*")


def merge_upload(store: DataFrame, wide: DataFrame, label: str = "dataset", prefix: str = "restaurant",
                 line_col: str = "line_no") -> DataFrame:
    """The store after upserting the upload's rated cells.

    ``store`` is the valid ratings ``(user_id, item_id, rating)``.  Where the
    upload rates a cell its value wins (source 'upload'); other cells keep the
    stored value (source 'store').  The result depends only on the two inputs,
    so rerunning or resuming the merge gives the same store.
    """
    latest = latest_upload_lines(wide, label, line_col)
    up = unpivot_ratings(latest.drop(line_col, label), "user_id", prefix).select(
        "user_id", "item_id", F.col("rating").alias("_up"))
    merged = store.select("user_id", "item_id", F.col("rating").alias("_st")).join(
        up, ["user_id", "item_id"], "full_outer")
    return merged.select(
        "user_id", "item_id",
        F.coalesce("_up", "_st").alias("rating"),
        F.when(F.col("_up").isNotNull(), "upload").otherwise("store").alias("source"))


def new_upload_users(wide: DataFrame, users: DataFrame, label: str = "dataset",
                     line_col: str = "line_no") -> DataFrame:
    """Upload ids missing from the registered users, as (user_id, 'User<id>')."""
    ids = latest_upload_lines(wide, label, line_col).select("user_id")
    return ids.join(users.select("user_id"), "user_id", "left_anti").select(
        "user_id", user_label("user_id").alias("user_label"))
