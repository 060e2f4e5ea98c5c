"""Profile jobs against their reference SQL on the small and odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tastegrid.operators.profiles import comparison_core, dense_core
from tastegrid.plans import profiles as P
from tests.conftest import assert_same_rows, data_dir, duck_for

JOBS = {
    "user_means": (P.user_means, P.USER_MEANS_SQL),
    "item_means": (P.item_means, P.ITEM_MEANS_SQL),
    "user_counts": (P.user_counts, P.USER_COUNTS_SQL),
    "item_counts": (P.item_counts, P.ITEM_COUNTS_SQL),
    "user_stddev": (P.user_stddev, P.USER_STDDEV_SQL),
    "item_stddev": (P.item_stddev, P.ITEM_STDDEV_SQL),
    "item_medians": (P.item_medians, P.ITEM_MEDIANS_SQL),
    "user_modes": (P.user_modes, P.USER_MODES_SQL),
    "item_modes": (P.item_modes, P.ITEM_MODES_SQL),
    "dataset_shape": (P.dataset_shape, P.DATASET_SHAPE_SQL),
    "completeness_counts": (P.completeness_counts, P.COMPLETENESS_COUNTS_SQL),
    "complete_users": (P.complete_users, P.COMPLETE_USERS_SQL),
    "item_rater_means": (P.item_rater_means, P.ITEM_RATER_MEANS_SQL),
    "user_profile": (P.user_profile, P.USER_PROFILE_SQL),
    "item_profile": (P.item_profile, P.ITEM_PROFILE_SQL),
    "ratings_with_user_mean": (P.ratings_with_user_mean, P.RATINGS_WITH_USER_MEAN_SQL),
    "top_mean_users": (P.top_mean_users, P.TOP_MEAN_USERS_SQL),
    "sign_cohort": (P.sign_cohort, P.SIGN_COHORT_SQL),
    "frequent_users": (P.frequent_users, P.FREQUENT_USERS_SQL),
    "frequent_items": (P.frequent_items, P.FREQUENT_ITEMS_SQL),
    "dense_core": (P.dense_core, P.DENSE_CORE_SQL),
    "rounded_histogram": (P.rounded_histogram, P.ROUNDED_HISTOGRAM_SQL),
    "interval_histogram": (P.interval_histogram, P.INTERVAL_HISTOGRAM_SQL),
    "item_interval_counts": (P.item_interval_counts, P.ITEM_INTERVAL_COUNTS_SQL),
    "rating_frequencies": (P.rating_frequencies, P.RATING_FREQUENCIES_SQL),
    "users_per_rating": (P.users_per_rating, P.USERS_PER_RATING_SQL),
    "user_mean_histogram": (P.user_mean_histogram, P.USER_MEAN_HISTOGRAM_SQL),
    "item_mean_histogram": (P.item_mean_histogram, P.ITEM_MEAN_HISTOGRAM_SQL),
    "user_sign_shares": (P.user_sign_shares, P.USER_SIGN_SHARES_SQL),
    "item_sign_shares": (P.item_sign_shares, P.ITEM_SIGN_SHARES_SQL),
    "visits_by_item_mean": (P.visits_by_item_mean, P.VISITS_BY_ITEM_MEAN_SQL),
    "mean_by_mode": (P.mean_by_mode, P.MEAN_BY_MODE_SQL),
    "mode_by_mean": (P.mode_by_mean, P.MODE_BY_MEAN_SQL),
    "mean_by_mode_trend": (P.mean_by_mode_trend, P.MEAN_BY_MODE_TREND_SQL),
    "mode_by_mean_trend": (P.mode_by_mean_trend, P.MODE_BY_MEAN_TREND_SQL),
    "frequency_users_trend": (P.frequency_users_trend, P.FREQUENCY_USERS_TREND_SQL),
    "rank_users_by_mean": (P.rank_users_by_mean, P.RANK_USERS_BY_MEAN_SQL),
    "mean_rank_groups": (P.mean_rank_groups, P.MEAN_RANK_GROUPS_SQL),
    "user_batches": (P.user_batches_job, P.USER_BATCHES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_profile_matches_sql(spark, name, scale):
    folder = os.path.join(data_dir(), scale)
    job, sql = JOBS[name]
    assert_same_rows(job(spark, folder), duck_for(folder), sql)


@pytest.mark.parametrize("core, rows", [(dense_core, 6), (comparison_core, 30)])
def test_users_are_counted_without_a_join(spark, capsys, core, rows):
    users = spark.range(10).withColumnRenamed("id", "user_id")
    v = users.select("user_id", F.explode(F.sequence(F.lit(0), "user_id")).alias("item_id"), F.lit(1.0).alias("rating"))
    found = core(v, 4)
    assert found.count() == rows and found.agg(F.min("user_id")).first()[0] == 4
    found.explain()
    assert capsys.readouterr().out.count("LeftSemi") == 1  # restaurants only
