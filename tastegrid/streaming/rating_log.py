"""Continuous jobs over the rating log read as a stream.

Each job reads the log with Structured Streaming (explicit schema), keeps its
running state in the state store under a checkpoint folder, and writes each
micro-batch's changed rows to a change table, one folder per batch id.  A
batch that is replayed after a failure overwrites its own folder, so restarts
neither lose nor double count anything.  The current table is the newest row
per key over the change folders (``current_*``), which any batch job can read
while the stream runs.

- ``stream_valid_store``: one row per (user_id, item_id), the latest rated_at
  winning, then the higher rating (a running max of the pair (rated_at,
  rating), so late rows replace older values and repeats change nothing).
- ``stream_item_stats``: the same store, plus per-restaurant count, mean and
  sample deviation, recomputed for the restaurants each batch touches.
- ``stream_daily_item_activity``: exact repeated rows removed, then a running
  count and sum per (UTC day of rated_at, restaurant); no watermark, so no row
  is ever dropped for lateness.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastegrid.functions.columns import is_valid_rating
from tastegrid.session import checkpoint_dir
from tastegrid.sources.tables import RATINGS, read_item_ids, read_user_ids, table_path

LOG_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
    T.StructField("rating", T.FloatType()), T.StructField("rated_at", T.TimestampType()),
])


def _is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path).isDirectory()


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rating log at ``path`` as a stream with the log schema.

    A folder is watched for new Parquet files.  A single file is read by
    watching its folder for that file name only.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or "/")


def default_out(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's tables and checkpoint under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tastegrid-stream-{name}-{uuid.uuid4().hex}"


def _write_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{path}/batch_id={batch_id}")
    return write


def _newest(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch id per key."""
    cols = [c for c in changes.columns if c not in keys and c != "batch_id"]
    best = changes.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _store_updates(spark: SparkSession, log: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Running best (rated_at, rating) per pair of the valid log rows; emits changed pairs."""
    valid = (log.where(is_valid_rating("rating"))
             .join(users, "user_id", "left_semi").join(items, "item_id", "left_semi"))
    best = valid.groupBy("user_id", "item_id").agg(
        F.max(F.struct("rated_at", F.col("rating").cast("double").alias("rating"))).alias("best"))
    return best.select("user_id", "item_id", F.col("best.rating").alias("rating"),
                       F.col("best.rated_at").alias("rated_at"))


def current_store(spark: SparkSession, out: str) -> DataFrame:
    return _newest(spark.read.parquet(f"{out}/store_changes"), ["user_id", "item_id"]).select(
        "user_id", "item_id", "rating", "rated_at")


def stream_valid_store(spark: SparkSession, folder: str, out: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the store stream over everything available, then return the current store."""
    out = out or default_out(spark, "store")
    log = read_log_stream(spark, table_path(folder, RATINGS), max_files_per_trigger)
    updates = _store_updates(spark, log, read_user_ids(spark, folder), read_item_ids(spark, folder))
    _run(updates.writeStream.outputMode("update").foreachBatch(_write_changes(f"{out}/store_changes")),
         f"{out}/_checkpoint")
    return current_store(spark, out)


def _item_stats_of(store: DataFrame) -> DataFrame:
    return store.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("std_rating"))


def current_item_stats(spark: SparkSession, out: str) -> DataFrame:
    return _newest(spark.read.parquet(f"{out}/item_stats_changes"), ["item_id"]).select(
        "item_id", "ratings", "mean_rating", "std_rating")


def stream_item_stats(spark: SparkSession, folder: str, out: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the item-statistics stream over everything available, then return the current statistics.

    Each batch first records its changed pairs, then recomputes the statistics
    of the restaurants those pairs belong to from the current store.
    """
    out = out or default_out(spark, "item-stats")
    log = read_log_stream(spark, table_path(folder, RATINGS), max_files_per_trigger)
    updates = _store_updates(spark, log, read_user_ids(spark, folder), read_item_ids(spark, folder))
    write_store = _write_changes(f"{out}/store_changes")
    write_stats = _write_changes(f"{out}/item_stats_changes")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_store(batch, batch_id)
        # Read what was written: using the batch again would run its stateful plan twice.
        session = batch.sparkSession
        touched = session.read.parquet(f"{out}/store_changes/batch_id={batch_id}").select("item_id").distinct()
        write_stats(_item_stats_of(current_store(session, out).join(touched, "item_id", "left_semi")), batch_id)

    _run(updates.writeStream.outputMode("update").foreachBatch(each_batch), f"{out}/_checkpoint")
    return current_item_stats(spark, out)


def current_daily_activity(spark: SparkSession, out: str) -> DataFrame:
    newest = _newest(spark.read.parquet(f"{out}/daily_changes"), ["day", "item_id"])
    return newest.select("day", "item_id", "ratings", (F.col("total") / F.col("ratings")).alias("mean_rating"))


def stream_daily_item_activity(spark: SparkSession, folder: str, out: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the daily activity stream over everything available, then return the current counts.

    Rows count when the rating is in scale and the restaurant is in the
    catalogue (unknown users count); exact repeated rows count once.
    """
    out = out or default_out(spark, "daily")
    log = read_log_stream(spark, table_path(folder, RATINGS), max_files_per_trigger)
    rows = (log.where(is_valid_rating("rating")).join(read_item_ids(spark, folder), "item_id", "left_semi")
            .dropDuplicates(["user_id", "item_id", "rating", "rated_at"]))
    # The UTC day, whatever the session's time zone is.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("rated_at") / 86_400).cast("int"))
    daily = rows.groupBy(day.alias("day"), "item_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum(F.col("rating").cast("double")).alias("total"))
    _run(daily.writeStream.outputMode("update").foreachBatch(_write_changes(f"{out}/daily_changes")),
         f"{out}/_checkpoint")
    return current_daily_activity(spark, out)
