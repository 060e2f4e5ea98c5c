"""Clustering jobs: users on (mean rating, sample deviation), globally or per rank group."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.operators.clustering import cluster_in_groups, cluster_users, user_features
from tastegrid.operators.ordering import rank_by_mean, rank_groups
from tastegrid.plans.base import load_valid
from tastegrid.sources.files import write_table


def cluster_users_by_profile(spark: SparkSession, folder: str, k: int = 100, out: str | None = None,
                             seed: int = 0) -> DataFrame:
    """Users clustered into k groups on (mean_user, std_user), sorted by mean_user.

    The within-cluster sum of squares of the chosen run is kept in
    ``cluster_users_by_profile.last_wcss`` and, with ``out``, written beside
    the assignment table.
    """
    assigned, wcss = cluster_users(user_features(load_valid(spark, folder)), k=k, seed=seed)
    cluster_users_by_profile.last_wcss = wcss
    result = assigned.orderBy("mean_user", "user_id")
    if out:
        write_table(result, os.path.join(out, "assignments"))
        spark.createDataFrame([(wcss,)], "wcss double").write.mode("overwrite").parquet(os.path.join(out, "wcss"))
    return result


cluster_users_by_profile.last_wcss = None


def cluster_within_groups(spark: SparkSession, folder: str, out: str | None = None, seed: int = 0) -> DataFrame:
    """Ten rank groups by ascending mean, each clustered separately with k half the group."""
    feats = user_features(load_valid(spark, folder))
    grouped = rank_groups(rank_by_mean(feats, "mean_user"))
    result = cluster_in_groups(grouped.select("user_id", "group_id", "mean_user", "std_user"), seed=seed)
    if out:
        write_table(result, os.path.join(out, "group_assignments"), partition_by=["group_id"])
    return result
