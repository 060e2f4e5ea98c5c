"""Row numbering after a range shuffle must agree with a single sorted pass."""

from __future__ import annotations

from pyspark.sql import functions as F

from tastegrid.operators.ordering import positions, rank_by_mean, rank_groups


def test_positions_match_sorted_order(spark):
    # Many rows over several shuffled partitions, with repeated means (ties by id).
    df = spark.range(0, 20000, numPartitions=7).select(
        F.col("id").alias("user_id"), (F.col("id") * 7919 % 101).cast("double").alias("mean_rating"))
    got = {r["user_id"]: r["position"] for r in rank_by_mean(df).collect()}
    want = sorted(range(20000), key=lambda i: ((i * 7919) % 101, i))
    assert [got[u] for u in want] == list(range(20000))


def test_rank_groups_sizes(spark):
    df = spark.range(0, 1007, numPartitions=5).select(
        F.col("id").alias("user_id"), (F.col("id") % 13).cast("double").alias("mean_rating"))
    sizes = {r["group_id"]: r["count"] for r in rank_groups(rank_by_mean(df)).groupBy("group_id").count().collect()}
    assert sizes == {**{g: 100 for g in range(1, 10)}, 0: 107}


def test_grouped_positions_restart_per_group(spark):
    df = spark.range(0, 300).select(F.col("id"), (F.col("id") % 3).alias("g"))
    out = positions(df, ["id"], group=["g"]).collect()
    for r in out:
        assert r["position"] == r["id"] // 3
