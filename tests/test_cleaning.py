"""A long rating log is dealt over more tasks, with the same outcome."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tastegrid.operators import cleaning


@pytest.fixture()
def store(spark):
    log = spark.range(6000).select((F.col("id") % 300).alias("user_id"), (F.col("id") % 7).alias("item_id"),
                                   (F.col("id") % 13 - 7).cast("float").alias("rating"), F.timestamp_seconds(F.col("id") % 2000).alias("rated_at"))
    users = spark.range(290).unionByName(spark.range(5)).withColumnRenamed("id", "user_id")
    return log, users, spark.range(6).withColumnRenamed("id", "item_id")


def rows_of(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_tasks_stay_small(store, monkeypatch):
    whole = rows_of(cleaning.valid_ratings(*store))
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 300)
    dealt = cleaning.valid_ratings(*store)
    assert rows_of(dealt) == whole and sum(whole.values()) == 290 * 6
    sizes = dealt.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) >= 15 and max(r[1] for r in sizes) <= 300


def test_classified_log_stays_the_same(store, monkeypatch):
    whole = rows_of(cleaning.classify_rating_log(*store))
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 300)
    assert rows_of(cleaning.classify_rating_log(*store)) == whole and sum(whole.values()) == 6000
