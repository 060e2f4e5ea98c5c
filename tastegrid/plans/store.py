"""Store jobs: validation, constraints, ingest and upsert of uploads, grids, splits,
request templates and prediction files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastegrid.functions.columns import round_half_even
from tastegrid.operators import cleaning, evaluation, lookup, reshape, upload
from tastegrid.operators.common import attach_scalars
from tastegrid.plans.base import VALID_RATINGS_SQL, load_valid
from tastegrid.sources import files
from tastegrid.sources.tables import (DINERS, IMPUTED_CELLS, PREDICTION_REQUESTS, RATING_MATRIX, RATINGS, RESTAURANTS,
                                      SEGMENTS, read_item_ids, read_ratings, read_table, read_user_ids, table_path)

#: Columns that a pivot makes at most.
MAX_COLUMNS = 10_000


def clean_rating_log(spark: SparkSession, folder: str, clean_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Every log row with one reason; 'valid' rows are the clean table, the rest the quarantine."""
    classified = cleaning.classify_rating_log(read_ratings(spark, folder), read_user_ids(spark, folder),
                                              read_item_ids(spark, folder))
    if clean_path and quarantine_path:
        cleaning.write_clean_and_quarantine(classified, clean_path, quarantine_path)
    return classified


def rating_store_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Offending rows per constraint of the store."""
    return cleaning.store_constraint_violations(read_ratings(spark, folder), read_table(spark, folder, DINERS),
                                                read_table(spark, folder, "restaurants"))


def complete_grid(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.complete_grid(load_valid(spark, folder), read_user_ids(spark, folder),
                                 read_item_ids(spark, folder))


def missing_cells(spark: SparkSession, folder: str) -> DataFrame:
    return reshape.missing_cells(load_valid(spark, folder), read_user_ids(spark, folder),
                                 read_item_ids(spark, folder))


def rating_vectors(spark: SparkSession, folder: str, width: int = 100) -> DataFrame:
    return reshape.rating_vectors(load_valid(spark, folder), width)


def holdout_split(spark: SparkSession, folder: str, seed: int = 0, out: str | None = None) -> DataFrame:
    """Valid ratings tagged 'train' (about 75%) or 'test' (about 25%) by a seeded hash."""
    split = evaluation.holdout_split(load_valid(spark, folder), seed=seed)
    if out:
        for part in ("train", "test"):
            split.where(F.col("split") == part).drop("split").write.mode("overwrite").parquet(
                os.path.join(out, part))
    return split


def rating_folds(spark: SparkSession, folder: str, seed: int = 0, folds: int = 3) -> DataFrame:
    return evaluation.assign_folds(load_valid(spark, folder), folds=folds, seed=seed)


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Members per (group, cluster) of the segments, with the largest and smallest size."""
    seg = read_table(spark, folder, SEGMENTS).where(F.col("cluster_id").isNotNull())
    sizes = seg.groupBy("group_id", "cluster_id").agg(F.count(F.lit(1)).alias("members"))
    bounds = sizes.agg(F.max("members").alias("largest"), F.min("members").alias("smallest"))
    return attach_scalars(sizes, bounds)


def _requests(spark: SparkSession, folder: str, template: str | None) -> DataFrame:
    """The request template: the headerless file at ``template``, or the store's table."""
    return files.read_template(spark, template) if template else read_table(spark, folder, PREDICTION_REQUESTS)


def _predictions(spark: SparkSession, folder: str, names, source: str | None) -> DataFrame:
    """The prediction files called ``names``: those in the folder ``source``, or the store's table."""
    if source:
        return files.read_predictions(spark, [os.path.join(source, name) for name in names])
    return read_table(spark, folder, IMPUTED_CELLS).where(F.col("file_name").isin(*names))


def parse_request_template(spark: SparkSession, folder: str, template: str | None = None) -> DataFrame:
    """Every request with its parsed ids; ``template`` reads a headerless file instead of the store's table."""
    return lookup.parse_requests(_requests(spark, folder, template), read_user_ids(spark, folder),
                                 read_item_ids(spark, folder))


def fill_template_from_file(spark: SparkSession, folder: str, file: str = "predicted_neighbours.csv",
                            out: str | None = None, sep: str = ",", template: str | None = None,
                            source: str | None = None) -> DataFrame:
    """Inner lookup of every request in one prediction file, in template order.

    ``template`` and ``source`` name a template file and the folder of the prediction files, for
    use instead of the store's tables.
    """
    answers = lookup.fill_template(_requests(spark, folder, template), _predictions(spark, folder, [file], source), "inner")
    if out:
        files.write_answers(answers, out, sep=sep)
    return answers


def fill_template_two_files(spark: SparkSession, folder: str, out: str | None = None, sep: str = ";",
                            names=("predicted_positive.csv", "predicted_negative.csv"),
                            template: str | None = None, source: str | None = None) -> DataFrame:
    """Left lookup in the union of two prediction files rounded to four decimals."""
    preds = _predictions(spark, folder, names, source).withColumn("rating", F.bround("rating", 4))
    answers = lookup.fill_template(_requests(spark, folder, template), preds, "left")
    if out:
        files.write_answers(answers, out, sep=sep)
    return answers


def pivot_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The valid ratings as a wide table: a row per user and a column for each restaurant of the catalogue."""
    items = sorted(r[0] for r in read_item_ids(spark, folder).distinct().limit(MAX_COLUMNS + 1).collect())
    if len(items) > MAX_COLUMNS:
        raise ValueError(f"more than {MAX_COLUMNS} restaurants; state the columns of the wide table")
    return reshape.pivot_ratings(load_valid(spark, folder), items)


def prediction_file_errors(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.prediction_file_errors(read_table(spark, folder, IMPUTED_CELLS), load_valid(spark, folder))


def ingest_rating_matrix(spark: SparkSession, folder: str, out: str | None = None,
                         source: str | None = None, sep: str = ";") -> DataFrame:
    """Wide upload to long ratings; writes users, items and ratings under ``out`` (replacing them).

    ``source`` reads a ';'-separated CSV upload instead of the store's upload table.
    """
    if source:
        wide = files.read_wide_csv(spark, source, sep=sep)
    else:
        wide = spark.read.schema(files.wide_schema().add("line_no", T.LongType())).parquet(
            os.path.join(folder, f"{RATING_MATRIX}.parquet"))
    tables = upload.ingest_wide(wide)
    if out:
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(os.path.join(out, name))
    return tables["ratings"]


def merge_rating_upload(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The store after upserting the upload.

    ``out`` gets the merged store's tables, which every job can read as its folder: ratings,
    diners with the upload's new users, and restaurants.  An upload carries no times, so its ratings
    take the newest time of the log; a rerun writes the same tables.
    """
    wide = read_table(spark, folder, RATING_MATRIX)
    merged = upload.merge_upload(load_valid(spark, folder), wide)
    if out:
        diners = read_table(spark, folder, DINERS).select("user_id", "user_label")
        new_users = upload.new_upload_users(wide, diners)
        timed = load_valid(spark, folder, keep_time=True).select("user_id", "item_id", "rated_at")
        newest = read_ratings(spark, folder).agg(F.max("rated_at").alias("newest"))
        stored = attach_scalars(merged.join(timed, ["user_id", "item_id"], "left"), newest).select(
            "user_id", "item_id", F.col("rating").cast("float").alias("rating"),
            F.when(F.col("source") == "upload", F.col("newest")).otherwise(F.col("rated_at")).alias("rated_at"))
        for name, table in {RATINGS: stored, DINERS: diners.unionByName(new_users),
                            RESTAURANTS: read_table(spark, folder, RESTAURANTS)}.items():
            table.write.mode("overwrite").parquet(table_path(out, name))
    return merged


# ---------------------------------------------------------------- reference SQL

_V = VALID_RATINGS_SQL

CLEAN_RATING_LOG_SQL = """
WITH flagged AS (
  SELECT r.*, r.user_id IN (SELECT user_id FROM diners) AS ku, r.item_id IN (SELECT item_id FROM restaurants) AS ki
  FROM ratings r
),
t AS (
  SELECT *, CASE WHEN rating IS NULL THEN 'null' WHEN isnan(rating) THEN 'nan' WHEN rating = 99 THEN 'unrated'
                 WHEN rating < -10 OR rating > 10 THEN 'out_of_scale' WHEN NOT ku THEN 'unknown_user'
                 WHEN NOT ki THEN 'unknown_item' END AS reject
  FROM flagged
),
p AS (
  SELECT user_id, item_id, rating, rated_at,
         row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS rn,
         first_value(rated_at) OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS wt,
         first_value(rating) OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, rating DESC) AS wr
  FROM t WHERE reject IS NULL
)
SELECT user_id, item_id, rating, rated_at, reject AS reason FROM t WHERE reject IS NOT NULL
UNION ALL
SELECT user_id, item_id, rating, rated_at,
       CASE WHEN rn = 1 THEN 'valid' WHEN rated_at = wt AND rating = wr THEN 'duplicate' ELSE 'superseded' END
FROM p
"""
RATING_STORE_CONSTRAINTS_SQL = """
SELECT 'null_rating' AS "check", count(*) FILTER (WHERE rating IS NULL) AS violations FROM ratings
UNION ALL SELECT 'nan_rating', count(*) FILTER (WHERE isnan(rating)) FROM ratings
UNION ALL SELECT 'unrated_marker', count(*) FILTER (WHERE rating = 99) FROM ratings
UNION ALL SELECT 'out_of_scale', count(*) FILTER (WHERE NOT isnan(rating) AND rating <> 99
                                                  AND (rating < -10 OR rating > 10)) FROM ratings
UNION ALL SELECT 'orphan_user', count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM diners)) FROM ratings
UNION ALL SELECT 'orphan_item', count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM restaurants)) FROM ratings
UNION ALL SELECT 'exact_duplicate', (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
UNION ALL SELECT 'repeated_pair', (SELECT count(*) FROM ratings)
                                  - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings))
UNION ALL SELECT 'duplicate_user_id', count(*) - count(DISTINCT user_id) FROM diners
UNION ALL SELECT 'duplicate_item_id', count(*) - count(DISTINCT item_id) FROM restaurants
"""
COMPLETE_GRID_SQL = _V + """
SELECT d.user_id, r.item_id, v.rating, v.rating IS NULL AS is_missing
FROM (SELECT DISTINCT user_id FROM diners) d CROSS JOIN (SELECT DISTINCT item_id FROM restaurants) r
LEFT JOIN valid v ON v.user_id = d.user_id AND v.item_id = r.item_id
"""
MISSING_CELLS_SQL = _V + """
SELECT d.user_id, r.item_id
FROM (SELECT DISTINCT user_id FROM diners) d CROSS JOIN (SELECT DISTINCT item_id FROM restaurants) r
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.user_id = d.user_id AND v.item_id = r.item_id)
"""
RATING_VECTORS_SQL = _V + """
SELECT user_id, list_transform(range(1, 101), lambda k: coalesce((list_filter(l, lambda x: x.i = k))[1].r, 0.0)) AS ratings
FROM (SELECT user_id, list({'i': item_id, 'r': rating}) AS l FROM valid GROUP BY user_id)
"""
_SPLIT_HASH = "('0x' || substr(md5(concat_ws(':', '0', user_id, item_id)), 1, 8))::BIGINT"
HOLDOUT_SPLIT_SQL = _V + f"""
SELECT user_id, item_id, rating, CASE WHEN {_SPLIT_HASH} % 4 < 1 THEN 'test' ELSE 'train' END AS split FROM valid
"""
RATING_FOLDS_SQL = _V + f"SELECT user_id, item_id, rating, CAST({_SPLIT_HASH} % 3 AS INTEGER) AS fold FROM valid"
CLUSTER_SIZES_SQL = """
WITH s AS (SELECT group_id, cluster_id, count(*) AS members FROM segments WHERE cluster_id IS NOT NULL GROUP BY 1, 2)
SELECT group_id, cluster_id, members, (SELECT max(members) FROM s) AS largest, (SELECT min(members) FROM s) AS smallest
FROM s
"""
PARSE_REQUEST_TEMPLATE_SQL = """
WITH t AS (
  SELECT line_no, TRY_CAST(regexp_extract(coalesce(user_label, ''), '[0-9]+') AS BIGINT) AS user_id,
         TRY_CAST(regexp_extract(coalesce(item_label, ''), '[0-9]+') AS BIGINT) AS item_id
  FROM prediction_requests
)
SELECT line_no, user_id, item_id,
       coalesce(user_id IN (SELECT user_id FROM diners), false) AS known_user,
       coalesce(item_id IN (SELECT item_id FROM restaurants), false) AS known_item
FROM t
"""
FILL_TEMPLATE_FROM_FILE_SQL = """
SELECT t.line_no, t.user_label, t.item_label, p.rating
FROM prediction_requests t
JOIN imputed_cells p ON p.user_label = t.user_label AND p.item_label = t.item_label
WHERE p.file_name = 'predicted_neighbours.csv'
"""
FILL_TEMPLATE_TWO_FILES_SQL = """
WITH p AS (SELECT user_label, item_label, round_even(rating, 4) AS rating FROM imputed_cells
           WHERE file_name IN ('predicted_positive.csv', 'predicted_negative.csv'))
SELECT t.line_no, t.user_label, t.item_label, p.rating
FROM prediction_requests t LEFT JOIN p ON p.user_label = t.user_label AND p.item_label = t.item_label
"""
PREDICTION_FILE_ERRORS_SQL = _V + """
SELECT p.file_name, count(*) AS cells, avg(abs(p.rating - v.rating)) AS mae,
       sqrt(avg((p.rating - v.rating) * (p.rating - v.rating))) AS rmse
FROM imputed_cells p
JOIN valid v ON p.user_label = 'User' || v.user_id AND p.item_label = 'Restaurant' || v.item_id
WHERE p.rating IS NOT NULL AND isfinite(p.rating)
GROUP BY p.file_name
"""
_UNPIVOT_UPLOAD = """
cells AS (
  SELECT user_id, CAST(substr(col, 11) AS BIGINT) AS item_id, val AS rating
  FROM (UNPIVOT src ON COLUMNS('^restaurant[0-9]+$') INTO NAME col VALUE val)
  WHERE NOT isnan(val) AND val BETWEEN -10 AND 10
)
"""
INGEST_RATING_MATRIX_SQL = """
WITH src AS (SELECT row_number() OVER (ORDER BY line_no) AS user_id, * EXCLUDE (line_no, dataset)
             FROM rating_matrix),
""" + _UNPIVOT_UPLOAD + "SELECT user_id, item_id, rating FROM cells"
MERGE_RATING_UPLOAD_SQL = _V + """,
parsed AS (SELECT TRY_CAST(regexp_extract(coalesce(dataset, ''), '[0-9]+') AS BIGINT) AS uid, *
           FROM rating_matrix),
latest AS (SELECT * FROM parsed WHERE uid IS NOT NULL AND uid <> 0
           QUALIFY row_number() OVER (PARTITION BY uid ORDER BY line_no DESC) = 1),
src AS (SELECT uid AS user_id, * EXCLUDE (uid, line_no, dataset) FROM latest),
""" + _UNPIVOT_UPLOAD + """
SELECT coalesce(c.user_id, v.user_id) AS user_id, coalesce(c.item_id, v.item_id) AS item_id,
       coalesce(c.rating, v.rating) AS rating, CASE WHEN c.rating IS NOT NULL THEN 'upload' ELSE 'store' END AS source
FROM cells c FULL OUTER JOIN valid v ON c.user_id = v.user_id AND c.item_id = v.item_id
"""
