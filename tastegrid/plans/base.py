"""Loading the inputs every job shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators.cleaning import valid_ratings
from tastegrid.sources.tables import read_item_ids, read_ratings, read_user_ids


def load_valid(spark: SparkSession, folder: str, keep_time: bool = False) -> DataFrame:
    """Valid ratings of the store in ``folder``: in scale, registered keys, latest per pair."""
    return valid_ratings(read_ratings(spark, folder), read_user_ids(spark, folder), read_item_ids(spark, folder),
                         keep_time=keep_time)


# Reference SQL (DuckDB dialect) for the valid ratings, used as the first CTE of
# the reference queries that tests compare the Spark jobs with.  Tables are
# views named after the store's tables.
VALID_RATINGS_SQL = """
WITH valid AS (
  SELECT user_id, item_id, rating, rated_at FROM (
    SELECT user_id, item_id, CAST(rating AS DOUBLE) AS rating, rated_at,
           row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS rn
    FROM ratings
    WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN -10 AND 10
      AND user_id IN (SELECT user_id FROM diners)
      AND item_id IN (SELECT item_id FROM restaurants)
  ) WHERE rn = 1
)
"""
