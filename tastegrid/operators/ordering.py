"""Positions, rank groups and batches of users without a single-partition window.

A global ``row_number()`` would pull every row into one task.  Instead rows
are range-partitioned on the sort key, numbered inside each partition in
sorted order, and shifted by the sizes of all earlier partitions (a table with
one row per partition).  Positions within groups subtract each group's first
position.  The sort key must be unique (callers end it with an id), which
makes the numbering deterministic under recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.operators.common import attach_scalars, cut_lineage
from tastegrid.session import shuffle_partitions

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positions(df: DataFrame, order: Sequence[str | Column], group: Sequence[str] = (),
              name: str = "position") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` within ``group``.

    ``order`` (after ``group``) must identify rows uniquely.  Cost: one range
    shuffle plus a per-partition size table and, with groups, a small
    aggregate of group starts, and one write of the tagged rows.
    """
    keys = [F.col(g).asc() for g in group] + [_as_col(c) for c in order]
    n_parts = max(1, shuffle_partitions(df.sparkSession))
    ranged = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    # The range bounds come from a sample, which may differ if the rows were
    # computed again; the tagged rows are written once so that the size
    # table and the numbering below read the same partitions.
    tagged = cut_lineage(ranged.withColumn("_mid", F.monotonically_increasing_id())
                         .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
                         .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe to broadcast.
    offsets = sizes.select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_offset") + F.col("_local"))
    numbered = numbered.drop("_mid", "_pid", "_local", "_offset")
    if group:
        starts = numbered.groupBy(*group).agg(F.min(name).alias("_start"))
        numbered = numbered.join(starts, list(group)).withColumn(name, F.col(name) - F.col("_start")).drop("_start")
    return numbered


def rank_by_mean(means: DataFrame, mean_col: str = "mean_rating") -> DataFrame:
    """Positions 0..n-1 by ascending mean, ties by user_id."""
    return positions(means, [F.col(mean_col).asc(), F.col("user_id").asc()])


def rank_groups(ranked: DataFrame, groups: int = 10) -> DataFrame:
    """Groups 9 down to 0 of ``size = max(1, n div 10)`` positions; the remainder joins group 0."""
    n = ranked.agg(F.count(F.lit(1)).alias("_n"))
    out = attach_scalars(ranked, n)
    size = F.greatest(F.lit(1), F.floor(F.col("_n") / groups))
    gid = F.greatest(F.lit(0), F.lit(groups - 1) - F.floor(F.col("position") / size)).cast("int")
    return out.withColumn("group_id", gid).drop("_n")


def batch_of(position: Column, n: Column, first: int = 11, size: int = 10) -> Column:
    """Batch index: a first batch of ``first`` users, then ``size`` each, the last holding the rest.

    ``min(max(p-1, 0), max(n-12, 0)) div 10`` for the defaults.
    """
    shift = first - size
    return F.floor(F.least(F.greatest(position - shift, F.lit(0)),
                           F.greatest(n - F.lit(first + 1), F.lit(0))) / size).cast("bigint")


def batch_size_of(batch: Column, n: Column, first: int = 11, size: int = 10) -> Column:
    """Members of a batch, computed from its index and the cohort size alone."""
    last = F.floor(F.greatest(n - F.lit(first + 1), F.lit(0)) / size)
    before_last = F.when(last == 0, F.lit(0)).otherwise(F.lit(first) + (last - 1) * size)
    return F.when(batch < last, F.when(batch == 0, F.lit(first)).otherwise(F.lit(size))) \
        .otherwise(n - before_last).cast("bigint")


def user_batches(ranked: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Batch index and size for positioned users, within ``group`` when given."""
    if group:
        sizes = ranked.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
        out = ranked.join(sizes, list(group))
    else:
        out = attach_scalars(ranked, ranked.agg(F.count(F.lit(1)).alias("_n")))
    out = out.withColumn("batch_id", batch_of(F.col("position"), F.col("_n")))
    return out.withColumn("batch_size", batch_size_of(F.col("batch_id"), F.col("_n"))).drop("_n")
