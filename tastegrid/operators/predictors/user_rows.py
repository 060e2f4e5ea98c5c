"""Ratings kept as one row per user, for fits that go over them again and again.

The restaurants' side of a model is a few numbers per restaurant.  It stays with Spark's driver and
travels to the tasks with each pass, where a user's side follows from the user's own row.
So ratings are shuffled once, and a pass returns one row of sums per restaurant and task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.common import PART, cut_lineage
from tastegrid.session import shuffle_partitions

#: Restaurants, counted once per part, whose state Spark's driver agrees to hold.
MAX_SLOTS = 10_000_000


@dataclass
class Ratings:
    """A batch of users: their parts and numbers of ratings, and per rating its user's place, restaurant's slot and value."""

    part: np.ndarray
    sizes: np.ndarray
    user: np.ndarray
    slot: np.ndarray
    value: np.ndarray

    def per_user(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.user, values, len(self.sizes))


def _batch(batch: pa.RecordBatch) -> Ratings:
    cells = batch.column(2)
    sizes = cells.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = cells.flatten()
    return Ratings(batch.column(0).to_numpy(), sizes, np.repeat(np.arange(len(sizes)), sizes),
                   flat.field("slot").to_numpy(), flat.field("rating").to_numpy())


@dataclass
class UserRows:
    """Users' ratings (part, user_id, cells) and, by slot, each restaurant's part, id, number of ratings and mean."""

    rows: DataFrame
    part: np.ndarray
    item_id: np.ndarray
    count: np.ndarray
    mean: np.ndarray

    def sums(self, find: Callable[[pa.RecordBatch, Ratings], np.ndarray], width: int) -> np.ndarray:
        """Sums over each restaurant's ratings of the ``width`` numbers that ``find`` gives for every rating."""
        slots = len(self.part)
        names = [f"s{i}" for i in range(width)]

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((slots, width))
            for batch in batches:
                ratings = _batch(batch)
                for i, column in enumerate(find(batch, ratings).T):
                    total[:, i] += np.bincount(ratings.slot, column, slots)
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), *(pa.array(c) for c in total[used].T)], names=["slot", *names])

        found = self.rows.mapInArrow(add, ", ".join(["slot bigint", *(f"{n} double" for n in names)])).groupBy("slot").agg(
            *(F.sum(n) for n in names)).collect()
        out = np.zeros((slots, width))
        for row in found:
            out[row[0]] = row[1:]
        return out

    def users(self, find: Callable[[pa.RecordBatch, Ratings], list], added: str) -> DataFrame:
        """(part, user_id) and the columns of the DDL string ``added``, one value per user each."""
        names = [PART, "user_id", *(c.split()[0] for c in added.split(", "))]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                new = [pa.array(c) for c in find(batch, _batch(batch))]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *new], names=names)
        return self.rows.mapInArrow(run, f"{PART} int, user_id bigint, {added}")

    def items(self, added: dict[str, np.ndarray]) -> DataFrame:
        """(part, item_id) and the given columns, as a frame."""
        table = pa.table({PART: pa.array(self.part, pa.int32()), "item_id": self.item_id, **added})
        return self.rows.sparkSession.createDataFrame(table)


def spread_by_user(df: DataFrame) -> DataFrame:
    """``df`` dealt by user over all shuffle partitions, however few its bytes, as each pass computes much per rating."""
    return df.repartition(shuffle_partitions(df.sparkSession), PART, "user_id")


def user_rows(train: DataFrame, *more) -> UserRows:
    """Deal ``train`` (part, user_id, item_id, rating) to one row per user; ``more`` are further columns made from the user's id."""
    stats = train.groupBy(PART, "item_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))
    if stats.limit(MAX_SLOTS + 1).count() > MAX_SLOTS:
        raise ValueError(f"more than {MAX_SLOTS} restaurants")
    found = stats.orderBy(PART, "item_id").toArrow()
    slots = train.sparkSession.createDataFrame(found.select([PART, "item_id"]).append_column("slot", pa.array(np.arange(len(found)))))
    rows = spread_by_user(train.join(slots, [PART, "item_id"])).groupBy(PART, "user_id").agg(
        F.collect_list(F.struct("slot", F.col("rating").cast("double").alias("rating"))).alias("cells"))
    return UserRows(cut_lineage(rows.select(F.col(PART).cast("int").alias(PART), F.col("user_id").cast("bigint").alias("user_id"), "cells", *more)),
                    *(found[c].to_numpy() for c in (PART, "item_id", "n", "mean")))
