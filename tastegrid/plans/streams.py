"""Streaming jobs over the store's rating log, each run until all available rows are in.

The functions run the stream with an available-now trigger and return the
current result table; with ``out`` the change tables and the checkpoint stay
there, and running again with the same ``out`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.plans.base import VALID_RATINGS_SQL
from tastegrid.streaming import rating_log as RL


def stream_rating_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The valid rating store kept by the stream: user_id, item_id, rating, rated_at."""
    return RL.stream_valid_store(spark, folder, out)


def item_stats_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-restaurant count, mean and sample deviation of the valid ratings, kept by the stream."""
    return RL.stream_item_stats(spark, folder, out)


def daily_item_activity_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per (UTC day, restaurant): count and mean of the in-scale log rows, repeats counted once."""
    return RL.stream_daily_item_activity(spark, folder, out)


# ---------------------------------------------------------------- reference SQL

STREAM_RATING_LOG_SQL = VALID_RATINGS_SQL + "SELECT user_id, item_id, rating, rated_at FROM valid"

ITEM_STATS_STREAM_SQL = VALID_RATINGS_SQL + """
SELECT item_id, count(*) AS ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating
FROM valid GROUP BY item_id
"""

DAILY_ITEM_ACTIVITY_STREAM_SQL = """
SELECT CAST(rated_at AS DATE) AS day, item_id, count(*) AS ratings, avg(CAST(rating AS DOUBLE)) AS mean_rating
FROM (
  SELECT DISTINCT user_id, item_id, rating, rated_at FROM ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN -10 AND 10
    AND item_id IN (SELECT item_id FROM restaurants)
) GROUP BY 1, 2
"""
