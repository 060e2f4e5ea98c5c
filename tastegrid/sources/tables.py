"""Reading the rating store's tables from a folder of Parquet files.

Every table lives at ``<folder>/<name>.parquet``.  Reads go through
``spark.read.parquet`` so Catalyst prunes columns and pushes filters into the
scan; callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATINGS = "ratings"
DINERS = "diners"
RESTAURANTS = "restaurants"
RATING_MATRIX = "rating_matrix"
PREDICTION_REQUESTS = "prediction_requests"
IMPUTED_CELLS = "imputed_cells"
SEGMENTS = "segments"
TASTE_SHEET = "taste_sheet"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the store."""
    return spark.read.parquet(table_path(folder, name))


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw rating log: user_id, item_id, rating (float, dirty), rated_at."""
    return read_table(spark, folder, RATINGS).select("user_id", "item_id", "rating", "rated_at")


def read_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Registered user ids."""
    return read_table(spark, folder, DINERS).select(F.col("user_id").cast("bigint").alias("user_id"))


def read_item_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue restaurant ids."""
    return read_table(spark, folder, RESTAURANTS).select(F.col("item_id").cast("bigint").alias("item_id"))


def read_clustered_users(spark: SparkSession, folder: str, groups: list[int] | None = None) -> DataFrame:
    """(user_id, group_id, cluster_id) of registered users with a cluster, of all rank groups or the given ones only.

    The choice of groups reaches the scan, so other groups' files and row groups are skipped.
    """
    seg = read_table(spark, folder, SEGMENTS).where(F.col("cluster_id").isNotNull())
    if groups is not None:
        seg = seg.where(F.col("group_id").isin(groups))
    return seg.select(F.col("user_id").cast("bigint").alias("user_id"), "group_id", "cluster_id").join(
        read_user_ids(spark, folder), "user_id", "left_semi")
