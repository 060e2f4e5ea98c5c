"""File formats at the edges: wide uploads, request templates, prediction files, answers.

Every reader takes an explicit schema (no inference) and every path and
separator is a parameter.  Row order that carries meaning is kept in an
explicit column (``line_no``), never in file order alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastegrid.operators.ordering import positions

TEMPLATE_SCHEMA = T.StructType([
    T.StructField("user_label", T.StringType()),
    T.StructField("item_label", T.StringType()),
    T.StructField("rating", T.StringType()),
])

PREDICTION_SCHEMA = T.StructType([
    T.StructField("user_label", T.StringType()),
    T.StructField("item_label", T.StringType()),
    T.StructField("rating", T.DoubleType()),
])


def wide_schema(n_items: int = 100, label: str = "dataset", prefix: str = "restaurant") -> T.StructType:
    """A label column then ``n_items`` double rating columns."""
    fields = [T.StructField(label, T.StringType())]
    fields += [T.StructField(f"{prefix}{k}", T.DoubleType()) for k in range(1, n_items + 1)]
    return T.StructType(fields)


def with_file_order(df: DataFrame, name: str = "line_no") -> DataFrame:
    """Number rows 1..n in file order without a single-partition pass.

    File order is (file path, block start, row within the block); the row
    index within a task comes from ``monotonically_increasing_id`` and the
    distributed numbering of ``positions`` turns that key into dense numbers.
    """
    keyed = df.select("*", F.col("_metadata.file_path").alias("_f"),
                      F.col("_metadata.file_block_start").alias("_b"),
                      F.monotonically_increasing_id().alias("_m"))
    numbered = positions(keyed, [F.col("_f").asc(), F.col("_b").asc(), F.col("_m").asc()], name="_pos")
    return numbered.withColumn(name, (F.col("_pos") + 1).cast("bigint")).drop("_f", "_b", "_m", "_pos")


def read_wide_csv(spark: SparkSession, path: str, sep: str = ";", n_items: int = 100, label: str = "dataset",
                  prefix: str = "restaurant", header: bool = True) -> DataFrame:
    """Read a headed wide rating matrix with an explicit schema, adding ``line_no``.

    Unparseable cells read as NULL (permissive mode), which the ingest then
    treats as unrated.
    """
    df = (spark.read.schema(wide_schema(n_items, label, prefix)).option("header", header)
          .option("sep", sep).option("mode", "PERMISSIVE").csv(path))
    return with_file_order(df)


def read_template(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read a headerless request template (user, item, ignored third field) with ``line_no``."""
    df = spark.read.schema(TEMPLATE_SCHEMA).option("header", False).option("sep", sep).csv(path)
    return with_file_order(df).select("line_no", "user_label", "item_label", "rating")


def read_predictions(spark: SparkSession, paths, sep: str = ",", header: bool = True) -> DataFrame:
    """Read labelled prediction files; ``file_name`` is the base name of each file."""
    df = spark.read.schema(PREDICTION_SCHEMA).option("header", header).option("sep", sep).csv(paths)
    return df.withColumn("file_name", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1))


#: Labels are written as they are; the CSV writer would trim white space.
AS_GIVEN = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_answers(df: DataFrame, path: str, sep: str = ";", order: str = "line_no", single_file: bool = False,
                  mode: str = "overwrite") -> None:
    """Write headerless answers sorted by ``order``.

    The sort is a range shuffle, so part files read in name order follow the
    template.  ``single_file`` funnels the result through one task and is
    meant for small outputs only.
    """
    out = df.orderBy(order)
    if single_file:
        out = out.coalesce(1)
    out.drop(order).write.mode(mode).option("header", False).option("sep", sep).options(**AS_GIVEN).csv(path)


def write_predictions(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite",
                      header: bool | None = None) -> None:
    """Write labelled predictions; a header when overwriting, none when appending (unless told)."""
    if header is None:
        header = mode == "overwrite"
    df.write.mode(mode).option("header", header).option("sep", sep).options(**AS_GIVEN).csv(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write a Parquet table, optionally partitioned (for pruning on later reads)."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    w.parquet(path)
