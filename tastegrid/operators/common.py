"""Small shared building blocks with explicit size bounds."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.session import checkpoint_dir

# The largest catalogue (number of restaurants) that is shipped whole to every
# task as one array.  Catalogues are small reference tables; a larger one is an
# error rather than a silent slow path.
MAX_CATALOGUE = 100_000
# Numbers a frame's independent parts from 0, such as the folds of a cross-validation.
PART = "part"


def with_part(df: DataFrame) -> DataFrame:
    """``df`` with its PART column; a frame without one is a single part."""
    return df if PART in df.columns else df.withColumn(PART, F.lit(0))


def of_part(values: list[float]) -> Column:
    """The row's part's value; ``values`` holds one number per part."""
    if len(values) == 1:
        return F.lit(float(values[0]))
    return F.element_at(F.array(*(F.lit(float(v)) for v in values)), F.col(PART) + 1)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a global aggregate) to every row of ``df``.

    The right side is a global aggregate, so it has exactly one row by
    construction and is safe to broadcast.
    """
    key = "__scalar_key__"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
            .drop(key))


def catalogue_array(items: DataFrame, name: str = "catalogue") -> DataFrame:
    """One row holding the sorted array of distinct catalogue ids and its size.

    Raises if the catalogue exceeds ``MAX_CATALOGUE`` ids, the bound that
    makes shipping it to every task safe.
    """
    arr = items.where(F.col("item_id").isNotNull()).agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("bigint"))).alias(name))
    arr = arr.withColumn(f"{name}_size", F.size(name))
    too_big = arr.where(F.col(f"{name}_size") > MAX_CATALOGUE).limit(1).count()
    if too_big:
        raise ValueError(f"catalogue larger than {MAX_CATALOGUE} items")
    return arr


def item_count(items: DataFrame) -> DataFrame:
    """One row: n_items, the number of distinct catalogue ids."""
    return items.agg(F.count_distinct("item_id").alias("n_items"))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned as is and Catalyst plans a
    shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """End a plan here: write ``df`` as a Parquet table in the shared checkpoint
    folder and read it back.

    Used where a result is read more than once and must be the same each
    time (an iterative job's state, or rows numbered after a sampled range
    shuffle), and where a lost executor must not replay earlier steps.  The
    scan also gives the optimizer real file statistics.  Each call writes a
    fresh folder, ``<checkpoint dir>/tastegrid-cut-<uuid>``.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tastegrid-cut-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
