"""Profile jobs: per-user and per-restaurant statistics, distributions and trends.

Each job reads the store in ``folder``, derives the valid ratings and returns
one small summary DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.operators import distributions as D
from tastegrid.operators import profiles as P
from tastegrid.operators.ordering import rank_by_mean, rank_groups, user_batches
from tastegrid.plans.base import VALID_RATINGS_SQL, load_valid
from tastegrid.sources.tables import read_item_ids, read_ratings


def user_means(spark: SparkSession, folder: str) -> DataFrame:
    return P.user_means(load_valid(spark, folder))


def item_means(spark: SparkSession, folder: str) -> DataFrame:
    return P.item_means(load_valid(spark, folder))


def user_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.user_counts(load_valid(spark, folder))


def item_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.item_counts(load_valid(spark, folder))


def user_stddev(spark: SparkSession, folder: str) -> DataFrame:
    return P.user_stddev(load_valid(spark, folder))


def item_stddev(spark: SparkSession, folder: str) -> DataFrame:
    return P.item_stddev(load_valid(spark, folder))


def item_medians(spark: SparkSession, folder: str) -> DataFrame:
    return P.item_medians(load_valid(spark, folder))


def approx_item_medians(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_item_medians(load_valid(spark, folder))


def approx_item_raters(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_item_raters(read_ratings(spark, folder))


def user_modes(spark: SparkSession, folder: str) -> DataFrame:
    return P.user_modes(load_valid(spark, folder))


def item_modes(spark: SparkSession, folder: str) -> DataFrame:
    return P.item_modes(load_valid(spark, folder))


def dataset_shape(spark: SparkSession, folder: str) -> DataFrame:
    return P.dataset_shape(load_valid(spark, folder))


def completeness_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.completeness_counts(load_valid(spark, folder), read_item_ids(spark, folder))


def complete_users(spark: SparkSession, folder: str) -> DataFrame:
    return P.complete_users(load_valid(spark, folder), read_item_ids(spark, folder))


def item_rater_means(spark: SparkSession, folder: str) -> DataFrame:
    return P.item_rater_means(load_valid(spark, folder))


def user_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.user_profile(load_valid(spark, folder))


def item_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.item_profile(load_valid(spark, folder))


def ratings_with_user_mean(spark: SparkSession, folder: str) -> DataFrame:
    return P.with_user_mean(load_valid(spark, folder))


def top_mean_users(spark: SparkSession, folder: str) -> DataFrame:
    return P.top_mean_users(load_valid(spark, folder))


def sign_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return P.sign_cohort(load_valid(spark, folder))


def frequent_users(spark: SparkSession, folder: str, more_than: int = P.FREQUENT_USER_MORE_THAN) -> DataFrame:
    return P.frequent_users(load_valid(spark, folder), more_than)


def frequent_items(spark: SparkSession, folder: str) -> DataFrame:
    return P.frequent_items(load_valid(spark, folder))


def dense_core(spark: SparkSession, folder: str) -> DataFrame:
    return P.dense_core(load_valid(spark, folder))


def rounded_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return D.rounded_histogram(load_valid(spark, folder))


def interval_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return D.interval_histogram(load_valid(spark, folder))


def item_interval_counts(spark: SparkSession, folder: str, max_item: int = 25) -> DataFrame:
    return D.item_interval_counts(load_valid(spark, folder), max_item)


def rating_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return D.rating_frequencies(load_valid(spark, folder))


def users_per_rating(spark: SparkSession, folder: str) -> DataFrame:
    return D.users_per_rating(load_valid(spark, folder))


def user_mean_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return D.user_mean_histogram(load_valid(spark, folder))


def item_mean_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return D.item_mean_histogram(load_valid(spark, folder))


def user_sign_shares(spark: SparkSession, folder: str) -> DataFrame:
    return D.user_sign_shares(load_valid(spark, folder))


def item_sign_shares(spark: SparkSession, folder: str) -> DataFrame:
    return D.item_sign_shares(load_valid(spark, folder))


def visits_by_item_mean(spark: SparkSession, folder: str) -> DataFrame:
    return D.visits_by_item_mean(load_valid(spark, folder))


def mean_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    return D.mean_by_mode(load_valid(spark, folder))


def mode_by_mean(spark: SparkSession, folder: str) -> DataFrame:
    return D.mode_by_mean(load_valid(spark, folder))


def mean_by_mode_trend(spark: SparkSession, folder: str) -> DataFrame:
    return D.mean_by_mode_trend(load_valid(spark, folder))


def mode_by_mean_trend(spark: SparkSession, folder: str) -> DataFrame:
    return D.mode_by_mean_trend(load_valid(spark, folder))


def frequency_users_trend(spark: SparkSession, folder: str) -> DataFrame:
    return D.frequency_users_trend(load_valid(spark, folder))


def rank_users_by_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Users numbered 0..n-1 by ascending mean rating, ties by user_id."""
    ranked = rank_by_mean(P.user_means(load_valid(spark, folder)))
    return ranked.select("user_id", "mean_rating", "position")


def mean_rank_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rank groups by ascending mean: group 9 holds the lowest means, group 0 the remainder."""
    ranked = rank_by_mean(P.user_means(load_valid(spark, folder)))
    return rank_groups(ranked).select("user_id", "mean_rating", "position", "group_id")


def cohort_batches(v: DataFrame, sign: str = "positive") -> DataFrame:
    """Positions and batches of a sign cohort sorted by mean."""
    return user_batches(rank_by_mean(P.cohort_users(v, sign)))


def user_batches_job(spark: SparkSession, folder: str, sign: str = "positive") -> DataFrame:
    """Batches of a mean-sorted sign cohort: 11 users, then 10 each, the last 11 to 20."""
    return cohort_batches(load_valid(spark, folder), sign).select("user_id", "position", "batch_id", "batch_size")


# ---------------------------------------------------------------- reference SQL
# DuckDB queries stating what each job returns, over views named after the
# store's tables.  Tests compare the Spark jobs with them.

_V = VALID_RATINGS_SQL
_USER_MODE = """
umode AS (
  SELECT user_id, arg_min(v, (-n, v)) AS mode_rating FROM (
    SELECT user_id, CAST(round_even(rating, 0) AS INTEGER) AS v, count(*) AS n FROM valid GROUP BY 1, 2
  ) GROUP BY user_id
),
ustat AS (
  SELECT user_id, count(*) AS ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating
  FROM valid GROUP BY user_id
),
uprof AS (SELECT s.*, m.mode_rating FROM ustat s JOIN umode m USING (user_id))
"""
_DENSE = """
nusers AS (SELECT count(DISTINCT user_id) AS n FROM valid),
fu AS (SELECT user_id FROM valid GROUP BY user_id HAVING count(*) > 90),
fi AS (SELECT item_id FROM valid GROUP BY item_id
       HAVING count(*) > (SELECT floor(n * 68000 / 73421) FROM nusers)),
core AS (SELECT user_id, item_id, rating FROM valid
         WHERE user_id IN (SELECT user_id FROM fu) AND item_id IN (SELECT item_id FROM fi))
"""
_TOTALS = "tot AS (SELECT count(DISTINCT user_id) AS n_users, count(*) AS n_ratings FROM valid)"

USER_MEANS_SQL = _V + "SELECT user_id, avg(rating) AS mean_rating FROM valid GROUP BY user_id"
ITEM_MEANS_SQL = _V + "SELECT item_id, avg(rating) AS mean_rating FROM valid GROUP BY item_id"
USER_COUNTS_SQL = _V + "SELECT user_id, count(*) AS ratings FROM valid GROUP BY user_id"
ITEM_COUNTS_SQL = _V + "SELECT item_id, count(*) AS ratings FROM valid GROUP BY item_id"
USER_STDDEV_SQL = _V + "SELECT user_id, stddev_samp(rating) AS std_rating FROM valid GROUP BY user_id"
ITEM_STDDEV_SQL = _V + "SELECT item_id, stddev_samp(rating) AS std_rating FROM valid GROUP BY item_id"
ITEM_MEDIANS_SQL = _V + "SELECT item_id, median(rating) AS median_rating FROM valid GROUP BY item_id"
USER_MODES_SQL = _V + "," + _USER_MODE + "SELECT user_id, mode_rating FROM umode"
ITEM_MODES_SQL = _V + """,
c AS (SELECT item_id, CAST(round_even(rating, 0) AS INTEGER) AS mode_rating, count(*) AS ratings
      FROM valid GROUP BY 1, 2)
SELECT item_id, mode_rating, ratings FROM c
WHERE ratings = (SELECT max(ratings) FROM c c2 WHERE c2.item_id = c.item_id)
"""
DATASET_SHAPE_SQL = _V + "," + _DENSE + """
SELECT 'all' AS scope, count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items
FROM valid
UNION ALL
SELECT 'dense_core', count(*), count(DISTINCT user_id), count(DISTINCT item_id) FROM core
"""
COMPLETENESS_COUNTS_SQL = _V + """,
c AS (SELECT user_id, count(*) = (SELECT count(DISTINCT item_id) FROM restaurants) AS complete
      FROM valid GROUP BY user_id)
SELECT b.complete, count(c.user_id) AS users
FROM (VALUES (true), (false)) b(complete) LEFT JOIN c ON c.complete = b.complete
GROUP BY b.complete
"""
COMPLETE_USERS_SQL = _V + """
SELECT user_id FROM valid GROUP BY user_id
HAVING count(*) = (SELECT count(DISTINCT item_id) FROM restaurants)
"""
ITEM_RATER_MEANS_SQL = _V + """,
um AS (SELECT user_id, avg(rating) AS m FROM valid GROUP BY user_id)
SELECT item_id, avg(m) AS rater_mean FROM valid JOIN um USING (user_id) GROUP BY item_id
"""
USER_PROFILE_SQL = _V + "," + _USER_MODE + \
    "SELECT user_id, ratings, mean_rating, std_rating, mode_rating FROM uprof"
ITEM_PROFILE_SQL = _V + """
SELECT item_id, count(*) AS ratings, avg(rating) AS mean_rating, stddev_samp(rating) AS std_rating,
       CAST(row_number() OVER (ORDER BY avg(rating), item_id) AS INTEGER) AS mean_rank
FROM valid GROUP BY item_id
"""
RATINGS_WITH_USER_MEAN_SQL = _V + """
SELECT user_id, item_id, rating, avg(rating) OVER (PARTITION BY user_id) AS user_mean,
       rating - avg(rating) OVER (PARTITION BY user_id) AS deviation
FROM valid
"""
TOP_MEAN_USERS_SQL = _V + """,
um AS (SELECT user_id, avg(rating) AS mean_rating FROM valid GROUP BY user_id HAVING avg(rating) > 0)
SELECT CAST(row_number() OVER (ORDER BY mean_rating DESC, user_id DESC) AS INTEGER) AS rank, user_id, mean_rating
FROM um ORDER BY mean_rating DESC, user_id DESC LIMIT 4
"""
SIGN_COHORT_SQL = _V + """
SELECT user_id, avg(rating) AS mean_rating,
       CASE WHEN avg(rating) > 0 THEN 'positive' ELSE 'negative' END AS cohort
FROM valid GROUP BY user_id HAVING avg(rating) <> 0
"""
FREQUENT_USERS_SQL = _V + "SELECT user_id, count(*) AS ratings FROM valid GROUP BY user_id HAVING count(*) > 90"
FREQUENT_ITEMS_SQL = _V + "," + _DENSE + """
SELECT item_id, count(*) AS ratings FROM valid WHERE item_id IN (SELECT item_id FROM fi) GROUP BY item_id
"""
DENSE_CORE_SQL = _V + "," + _DENSE + "SELECT user_id, item_id, rating FROM core"
ROUNDED_HISTOGRAM_SQL = _V + """
SELECT CASE WHEN v = 10 THEN 9 ELSE v END AS value, count(*) AS ratings
FROM (SELECT CAST(round_even(rating, 0) AS INTEGER) AS v FROM valid) GROUP BY 1
"""
INTERVAL_HISTOGRAM_SQL = _V + "," + _TOTALS + """,
b AS (SELECT CAST(least(floor((rating + 10) / 2), 9) AS INTEGER) AS bin FROM valid),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(10)),
c AS (SELECT bins.bin, count(b.bin) AS ratings FROM bins LEFT JOIN b USING (bin) GROUP BY bins.bin)
SELECT CAST(-10 + 2 * bin AS DOUBLE) AS lower,
       CAST(CASE WHEN bin = 9 THEN 11 ELSE -8 + 2 * bin END AS DOUBLE) AS upper,
       ratings, 100.0 * ratings / n_users AS pct_of_users, ratings / n_ratings AS share
FROM c, tot
"""
ITEM_INTERVAL_COUNTS_SQL = _V + """,
b AS (SELECT item_id, CAST(ceil((rating + 10) / 5) - 1 AS INTEGER) AS bin FROM valid WHERE item_id <= 25)
SELECT item_id, CAST(-10 + 5 * bin AS DOUBLE) AS lower, CAST(-5 + 5 * bin AS DOUBLE) AS upper,
       count(*) AS ratings
FROM b WHERE bin >= 0 GROUP BY item_id, bin
"""
RATING_FREQUENCIES_SQL = _V + "," + _TOTALS + """,
c AS (SELECT round_even(rating, 1) + 0.0 AS value, count(*) AS ratings FROM valid GROUP BY 1)
SELECT value, ratings, ratings / n_users AS per_user, ratings / n_ratings AS share FROM c, tot
"""
USERS_PER_RATING_SQL = _V + """
SELECT round_even(rating, 1) + 0.0 AS value, count(DISTINCT user_id) AS users FROM valid GROUP BY 1
"""
USER_MEAN_HISTOGRAM_SQL = _V + """
SELECT CAST(round_even(m, 0) AS INTEGER) AS mean_value, count(*) AS users
FROM (SELECT avg(rating) AS m FROM valid GROUP BY user_id) GROUP BY 1
"""
ITEM_MEAN_HISTOGRAM_SQL = _V + """
SELECT CAST(round_even(m, 0) AS INTEGER) AS mean_value, count(*) AS items
FROM (SELECT avg(rating) AS m FROM valid GROUP BY item_id) GROUP BY 1
"""
_SIGN_SHARES = """,
m AS (SELECT avg(rating) AS m FROM valid GROUP BY {key}),
s AS (SELECT count(*) FILTER (WHERE m >= 0) AS nn, count(*) FILTER (WHERE m < 0) AS neg, count(*) AS total FROM m)
SELECT 'non_negative' AS side, nn AS {name}, round_even(100.0 * nn / total, 1) AS percent FROM s
UNION ALL
SELECT 'negative', neg, round_even(100.0 * neg / total, 1) FROM s
"""
USER_SIGN_SHARES_SQL = _V + _SIGN_SHARES.format(key="user_id", name="users")
ITEM_SIGN_SHARES_SQL = _V + _SIGN_SHARES.format(key="item_id", name="items")
VISITS_BY_ITEM_MEAN_SQL = _V + """
SELECT CAST(round_even(m, 0) AS INTEGER) AS mean_value, count(*) AS items, avg(n) AS avg_ratings
FROM (SELECT avg(rating) AS m, count(*) AS n FROM valid GROUP BY item_id) GROUP BY 1
"""
MEAN_BY_MODE_SQL = _V + "," + _USER_MODE + """
SELECT mode_rating, count(*) AS users, avg(mean_rating) AS avg_user_mean FROM uprof GROUP BY mode_rating
"""
MODE_BY_MEAN_SQL = _V + "," + _USER_MODE + """
SELECT CAST(round_even(mean_rating, 0) AS INTEGER) AS mean_value, count(*) AS users,
       avg(mode_rating) AS avg_user_mode
FROM uprof GROUP BY 1
"""
_TREND = """,
line AS (SELECT CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
                CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept FROM pts)
SELECT {extra}x, y, intercept + slope * x AS fitted, slope, intercept FROM pts, line
"""
MEAN_BY_MODE_TREND_SQL = _V + "," + _USER_MODE + """,
pts AS (SELECT CAST(mode_rating AS DOUBLE) AS x, avg(mean_rating) AS y FROM uprof GROUP BY mode_rating)
""" + _TREND.format(extra="")
MODE_BY_MEAN_TREND_SQL = _V + "," + _USER_MODE + """,
pts AS (SELECT CAST(CAST(round_even(mean_rating, 0) AS INTEGER) AS DOUBLE) AS x, avg(mode_rating) AS y
        FROM uprof GROUP BY 1)
""" + _TREND.format(extra="")
FREQUENCY_USERS_TREND_SQL = _V + "," + _TOTALS + """,
pts AS (SELECT round_even(rating, 1) + 0.0 AS value, CAST(count(DISTINCT user_id) AS DOUBLE) AS x,
               count(*) / max(n_users) AS y
        FROM valid, tot GROUP BY 1)
""" + _TREND.format(extra="value, ")
_RANKED = """,
um AS (SELECT user_id, avg(rating) AS mean_rating FROM valid GROUP BY user_id),
ranked AS (SELECT user_id, mean_rating, row_number() OVER (ORDER BY mean_rating, user_id) - 1 AS position FROM um)
"""
RANK_USERS_BY_MEAN_SQL = _V + _RANKED + "SELECT user_id, mean_rating, position FROM ranked"
MEAN_RANK_GROUPS_SQL = _V + _RANKED + """
SELECT user_id, mean_rating, position,
       CAST(greatest(0, 9 - position // greatest(1, (SELECT count(*) FROM ranked) // 10)) AS INTEGER) AS group_id
FROM ranked
"""
USER_BATCHES_SQL = _V + """,
um AS (SELECT user_id, avg(rating) AS m FROM valid GROUP BY user_id HAVING avg(rating) > 0),
p AS (SELECT user_id, row_number() OVER (ORDER BY m, user_id) - 1 AS position, count(*) OVER () AS n FROM um),
b AS (SELECT user_id, position, least(greatest(position - 1, 0), greatest(n - 12, 0)) // 10 AS batch_id FROM p)
SELECT user_id, position, batch_id, count(*) OVER (PARTITION BY batch_id) AS batch_size FROM b
"""
