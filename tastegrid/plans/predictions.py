"""Prediction jobs: fit a predictor on the valid ratings and score the request template.

Requests take their ids from the first run of ASCII digits in each label; a
side with no digits, or without a valid rating, is unknown.  Every job returns
one row per template row: line_no, user_id, item_id, prediction (clipped to
the scale).
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.columns import format_four_decimals, parse_label_id
from tastegrid.operators.common import PART, cut_lineage, with_part
from tastegrid.operators.evaluation import assign_folds, holdout_split
from tastegrid.operators.profiles import comparison_core
from tastegrid.operators.predictors.base import RatingModel
from tastegrid.operators.predictors.baseline import baseline_sql, fit_baseline
from tastegrid.operators.predictors.coclustering import fit_co_clustering, fit_normal
from tastegrid.operators.predictors.factorization import fit_biased_mf, fit_nmf, fit_svdpp
from tastegrid.operators.predictors.neighbours import KINDS, fit_knn
from tastegrid.operators.predictors.recommending import recommend
from tastegrid.operators.predictors.slope_one import fit_slope_one
from tastegrid.operators.similarity import sparse_vectors, top_neighbours
from tastegrid.plans.base import VALID_RATINGS_SQL, load_valid
from tastegrid.sources import files
from tastegrid.sources.tables import PREDICTION_REQUESTS, read_item_ids, read_table, read_user_ids


def request_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every template row with parsed ids: line_no, user_label, item_label, user_id, item_id."""
    t = read_table(spark, folder, PREDICTION_REQUESTS)
    return t.select("line_no", "user_label", "item_label", parse_label_id("user_label").alias("user_id"),
                    parse_label_id("item_label").alias("item_id"))


def _score(model, spark: SparkSession, folder: str) -> DataFrame:
    """Score the distinct requested pairs once, then answer every template row."""
    req = request_pairs(spark, folder)
    pairs = req.select("user_id", "item_id").distinct()
    scored = model.predict(pairs).select(F.col("user_id").alias("_su"), F.col("item_id").alias("_si"),
                                         "prediction")
    cond = F.col("user_id").eqNullSafe(F.col("_su")) & F.col("item_id").eqNullSafe(F.col("_si"))
    return req.join(scored, cond, "left").select("line_no", "user_id", "item_id", "prediction")


def baseline_biases(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted baseline as rows: ('global', 0, mu), ('user', id, b_u), ('item', id, b_i)."""
    m = fit_baseline(load_valid(spark, folder))
    glob = spark.range(1).select(F.lit("global").alias("kind"), F.lit(0).cast("bigint").alias("id"),
                                 F.lit(m.mu).alias("value"))
    users = m.user_bias.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("bu").alias("value"))
    items = m.item_bias.select(F.lit("item").alias("kind"), F.col("item_id").alias("id"), F.col("bi").alias("value"))
    return glob.unionByName(users).unionByName(items)


def baseline_request_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return _score(fit_baseline(load_valid(spark, folder)), spark, folder)


def normal_predictor_scores(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Each template row gets its own reproducible normal draw (keyed by line_no)."""
    model = fit_normal(load_valid(spark, folder), seed, keys=("line_no",))
    req = request_pairs(spark, folder)
    return model.predict(req).select("line_no", "user_id", "item_id", "prediction")


def knn_basic_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return _score(fit_knn(load_valid(spark, folder), read_item_ids(spark, folder), "basic"), spark, folder)


def knn_means_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return _score(fit_knn(load_valid(spark, folder), read_item_ids(spark, folder), "means"), spark, folder)


def knn_zscore_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return _score(fit_knn(load_valid(spark, folder), read_item_ids(spark, folder), "zscore"), spark, folder)


def knn_baseline_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return _score(fit_knn(load_valid(spark, folder), read_item_ids(spark, folder), "baseline"), spark, folder)


def knn_predictions_law(spark: SparkSession, folder: str) -> DataFrame:
    """The neighbours behind each k-NN answer, with the similarity and the four forms of their rating that the predictors average.

    One row per request and neighbour; requests of an unknown side have none.
    """
    model = fit_knn(load_valid(spark, folder), read_item_ids(spark, folder), "baseline")
    req = request_pairs(spark, folder).select("line_no", "user_id", "item_id")
    found = model.neighbours(req.select("user_id", "item_id").distinct(), KINDS)
    return req.join(found, ["user_id", "item_id"]).select(
        "line_no", F.col("rank").cast("int").alias("rank"), "neighbour_id", "similarity", F.col("basic").alias("rating"),
        F.col("means").alias("centred"), "zscore", F.col("baseline").alias("residual"))


def slope_one_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return _score(fit_slope_one(load_valid(spark, folder)), spark, folder)


def biased_mf_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return _score(fit_biased_mf(load_valid(spark, folder)), spark, folder)


def recommend_restaurants(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """For every registered user, the ``n`` unrated restaurants with the highest biased-MF estimates."""
    v = cut_lineage(load_valid(spark, folder))
    return recommend(fit_biased_mf(v), v, read_user_ids(spark, folder), read_item_ids(spark, folder), n)


def nmf_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return _score(fit_nmf(load_valid(spark, folder)), spark, folder)


def svdpp_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return _score(fit_svdpp(load_valid(spark, folder)), spark, folder)


def co_clustering_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return _score(fit_co_clustering(load_valid(spark, folder)), spark, folder)


def co_clustering_fixed_start(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Co-clustering from clusters by id modulo ``k``, so that the outcome is reproducible; with each request's clusters."""
    start = [F.pmod(F.col(key), F.lit(k)) for key in ("user_id", "item_id")]
    model = fit_co_clustering(load_valid(spark, folder), k, k, user_start=start[0], item_start=start[1])
    req = with_part(request_pairs(spark, folder).select("line_no", "user_id", "item_id"))
    return model.with_clusters(model.predict(req)).select(
        "line_no", "user_id", "item_id", F.col("cu").alias("user_cluster"), F.col("ci").alias("item_cluster"), "prediction")


def msd_top_neighbours(spark: SparkSession, folder: str, k: int = 40) -> DataFrame:
    """For each known user named in the template, the k most MSD-similar users."""
    v = load_valid(spark, folder)
    items = read_item_ids(spark, folder)
    vecs = cut_lineage(sparse_vectors(v, items))
    asked = request_pairs(spark, folder).select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return top_neighbours(vecs.join(asked, "user_id", "left_semi"), vecs, "msd", k)


def _answer_template(spark: SparkSession, folder: str, fit, out: str | None, sep: str, seed: int) -> tuple[DataFrame, float]:
    """``fit`` a model on 75% of the valid ratings; its four-decimal answers in order, and its mean absolute error on the rest."""
    split = cut_lineage(holdout_split(load_valid(spark, folder), seed=seed))
    model = fit(split.where(F.col("split") == "train").drop("split"))
    scored_test = model.predict(split.where(F.col("split") == "test").drop("split"))
    mae = cut_lineage(scored_test.agg(F.avg(F.abs(F.col("prediction") - F.col("rating"))).alias("holdout_mae")))
    req = request_pairs(spark, folder).select("line_no", "user_label", "item_label")
    answers = req.join(_score(model, spark, folder).select("line_no", "prediction"), "line_no").select(
        "line_no", "user_label", "item_label", format_four_decimals("prediction").alias("rating"))
    if out:
        answers = cut_lineage(answers)
        files.write_answers(answers, os.path.join(out, "answers"), sep=sep)
        mae.write.mode("overwrite").option("header", True).csv(os.path.join(out, "holdout_mae"))
    return answers, mae.first()[0]


def predict_request_template(spark: SparkSession, folder: str, out: str | None = None, sep: str = ";",
                             seed: int = 0, factors: int = 100, epochs: int = 20) -> DataFrame:
    """Biased MF fitted on 75% of the valid ratings; hold-out MAE; four-decimal answers in order.

    The hold-out MAE is reported through ``last_holdout_mae`` and, with
    ``out``, written as a one-row CSV file beside the answers.
    """
    answers, predict_request_template.last_holdout_mae = _answer_template(
        spark, folder, lambda train: fit_biased_mf(train, factors=factors, epochs=epochs), out, sep, seed)
    return answers


predict_request_template.last_holdout_mae = None


ALGORITHMS = ("normal", "baseline", "knn_basic", "knn_means", "knn_zscore", "knn_baseline", "svd", "svdpp",
              "nmf", "slope_one", "co_clustering")


def fit_algorithm(name: str, train: DataFrame, items: DataFrame, seed: int = 0):
    """Fit one of ``ALGORITHMS`` at its default settings."""
    if name == "normal":
        return fit_normal(train, seed)
    if name == "baseline":
        return fit_baseline(train)
    if name.startswith("knn_"):
        return fit_knn(train, items, name.removeprefix("knn_"))
    if name == "svd":
        return fit_biased_mf(train, seed=seed)
    if name == "svdpp":
        return fit_svdpp(train)
    if name == "nmf":
        return fit_nmf(train)
    if name == "slope_one":
        return fit_slope_one(train)
    if name == "co_clustering":
        return fit_co_clustering(train, seed=seed)
    raise ValueError(f"unknown algorithm {name}")


def _written(model):
    """``model`` with its tables computed and written, so that scoring repeats none of the fit."""
    for name, value in vars(model).items():
        if isinstance(value, DataFrame):
            setattr(model, name, cut_lineage(value))
        elif isinstance(value, RatingModel):
            _written(value)
    return model


def compare_predictors(spark: SparkSession, folder: str, algorithms=ALGORITHMS, folds: int = 3,
                       seed: int = 0, out: str | None = None) -> DataFrame:
    """Leaderboard of predictors by cross-validated RMSE on the frequent users' ratings of restaurants that most of them rated.

    These ratings get one fold each from a seeded hash of the pair, shared
    by every algorithm.  For each fold, a model is fitted on the other folds and scored on this one.  The
    models of all folds are fitted together, each on its own part of the training data, so an algorithm
    runs as one series of Spark jobs.  Returns algorithm, test_rmse (mean of the
    fold RMSEs), fit_time and test_time (wall-clock seconds of those jobs, per fold), sorted by test_rmse; ``out`` gets
    the same rows as one CSV file with a header.
    """
    core = cut_lineage(assign_folds(comparison_core(load_valid(spark, folder)), folds, seed))
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda p: p != F.col("fold"))
    train = cut_lineage(core.select("user_id", "item_id", "rating", F.explode(others).alias(PART)))
    test = core.withColumnRenamed("fold", PART)
    items = read_item_ids(spark, folder)
    rows = []
    for name in algorithms:
        start = time.perf_counter()
        model = _written(fit_algorithm(name, train, items, seed))
        fitted = time.perf_counter()
        errors = model.predict(test).groupBy(PART).agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)))
        mean = errors.agg(F.avg(errors.columns[1])).first()[0]
        rows.append((name, float("nan") if mean is None else float(mean), (fitted - start) / folds,
                     (time.perf_counter() - fitted) / folds))
    board = spark.createDataFrame(rows, "algorithm string, test_rmse double, fit_time double, test_time double")
    board = board.orderBy("test_rmse", "algorithm")
    if out:  # one row per algorithm
        board.coalesce(1).write.mode("overwrite").option("header", True).csv(out)
    return board


def answer_with_best_predictor(spark: SparkSession, folder: str, algorithms=ALGORITHMS, out: str | None = None, sep: str = ";",
                               seed: int = 0) -> DataFrame:
    """Compare the predictors, then let the one with the lowest error answer every request.

    The winner is fitted anew on 75% of all valid ratings.  With ``out``, the leaderboard, the
    answers and the winner's mean absolute error on the other 25% are written there; the error is also
    kept in ``last_holdout_mae``.  Adds the winner's name to every answer.
    """
    board = compare_predictors(spark, folder, algorithms, seed=seed, out=out and os.path.join(out, "leaderboard"))
    best = board.first()["algorithm"]
    items = read_item_ids(spark, folder)
    answers, answer_with_best_predictor.last_holdout_mae = _answer_template(
        spark, folder, lambda train: fit_algorithm(best, train, items, seed), out, sep, seed)
    return answers.withColumn("algorithm", F.lit(best))


answer_with_best_predictor.last_holdout_mae = None


# ---------------------------------------------------------------- reference SQL

_BASE = baseline_sql(VALID_RATINGS_SQL)
BASELINE_BIASES_SQL = _BASE + """
SELECT 'global' AS kind, CAST(0 AS BIGINT) AS id, mu AS value FROM mu
UNION ALL SELECT 'user', user_id, bu FROM bu10
UNION ALL SELECT 'item', item_id, bi FROM bi10
"""
BASELINE_REQUEST_PREDICTIONS_SQL = _BASE + """,
req AS (SELECT line_no, TRY_CAST(regexp_extract(coalesce(user_label, ''), '[0-9]+') AS BIGINT) AS user_id,
               TRY_CAST(regexp_extract(coalesce(item_label, ''), '[0-9]+') AS BIGINT) AS item_id
        FROM prediction_requests)
SELECT req.line_no, req.user_id, req.item_id,
       greatest(-10, least(10, mu.mu + coalesce(u.bu, 0) + coalesce(i.bi, 0))) AS prediction
FROM req CROSS JOIN mu LEFT JOIN bu10 u ON u.user_id = req.user_id LEFT JOIN bi10 i ON i.item_id = req.item_id
"""

KNN_PREDICTIONS_LAW_SQL = _BASE + """,
req AS (SELECT line_no, TRY_CAST(regexp_extract(coalesce(user_label, ''), '[0-9]+') AS BIGINT) AS u,
               TRY_CAST(regexp_extract(coalesce(item_label, ''), '[0-9]+') AS BIGINT) AS i
        FROM prediction_requests),
sims AS (SELECT a.user_id AS u, b.user_id AS v, 1 / (1 + avg((a.rating - b.rating) * (a.rating - b.rating))) AS s
         FROM valid a JOIN valid b ON a.item_id = b.item_id AND a.user_id <> b.user_id
         WHERE a.user_id IN (SELECT u FROM req) GROUP BY 1, 2),
stats AS (SELECT user_id, avg(rating) AS mean, stddev_pop(rating) AS sd FROM valid GROUP BY 1),
ranked AS (SELECT line_no, row_number() OVER (PARTITION BY line_no ORDER BY round(s, 12) DESC, v) AS rank, v, s, i, rating
           FROM req JOIN sims USING (u) JOIN valid ON valid.user_id = v AND valid.item_id = i)
SELECT line_no, CAST(rank AS INT) AS rank, v AS neighbour_id, s AS similarity, rating, rating - mean AS centred,
       (rating - mean) / CASE WHEN sd > 0 THEN sd ELSE (SELECT stddev_pop(rating) FROM valid) END AS zscore,
       rating - mu - bu - bi AS residual
FROM ranked JOIN stats ON stats.user_id = v CROSS JOIN mu JOIN bu10 ON bu10.user_id = v JOIN bi10 ON bi10.item_id = i
WHERE rank <= 40
"""
