"""Hard negatives for contrastive training, by a secondary-sort shuffle.

An anchor's positives are the rows of its own label that score highest with it.  A hard
negative has another label and scores within a stated share of a positive.  Anchors meet all
rows tile by tile, and a tile keeps only the rows that can still be among an anchor's first.
What is left is shuffled by anchor and sorted by falling score, so that one pass over the
stream opens a window at each positive and fills it from the negatives that follow, whatever
the number of rows of an anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.operators.common import cut_lineage

#: A tile compares this many anchors with this many rows.
ANCHOR_TILE, ROW_TILE = 2048, 4096
#: Marks pairs that don't count in a tile's matrix of scores.
NEVER = np.iinfo(np.int64).min


def whole_vectors(rows: DataFrame, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """id, label and the scaled vector in whole numbers, one row per id.

    Rows without an id, a label or a vector, or with a null or non-finite component, are left
    out.  Of rows that share an id, the one with the least label and vector counts.
    """
    x = F.col("vector")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    found = rows.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"),
                        F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & ~bad)
    one = found.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return one.select("id", "row.label", F.transform("row.vector", lambda v: F.floor(v * scale)).alias("vector"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones end in zeros."""
    lists = column.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _keys(anchors: pa.Table, rows: pa.Table, same_label: bool) -> tuple[np.ndarray, np.ndarray]:
    """The tile's row ids in order, and per anchor one number per row: higher scores, then smaller ids, come last.

    A key is ``score * n + place`` for n rows, so sorting keys sorts pairs exactly.
    """
    order = np.argsort(rows["id"].to_numpy(), kind="stable")[::-1]
    rows = rows.take(pa.array(order))
    width = max(1, *(max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False), default=1) for t in (anchors, rows)))
    a, r = _matrix(anchors["vector"], width), _matrix(rows["vector"], width)
    if max(abs(a).max(initial=0), 1) * max(abs(r).max(initial=0), 1) * width >= 2 ** 53:  # beyond exact sums of doubles
        a, r = a.astype(np.int64), r.astype(np.int64)
    ids = rows["id"].to_numpy()
    keys = (a @ r.T).astype(np.int64) * len(ids) + np.arange(len(ids))
    same = anchors["label"].to_numpy()[:, None] == rows["label"].to_numpy()
    keys[(same != same_label) | (anchors["id"].to_numpy()[:, None] == ids)] = NEVER
    return ids, keys


def _tile_rows(anchors: pa.Table, ids: np.ndarray, owner: np.ndarray, keys: np.ndarray) -> pa.Table:
    """(anchor, score, id) of the kept keys, each once."""
    owner, keys = owner[keys > NEVER], keys[keys > NEVER]
    owner, keys = np.unique(np.stack([owner, keys]), axis=1) if len(keys) else (owner, keys)
    n = max(1, len(ids))
    return pa.table({"anchor_id": anchors["id"].to_numpy()[owner], "score": keys // n, "id": ids[keys % n]})


def _best_positives(most: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, keys = _keys(anchors, rows, True)
        keys = np.sort(keys, axis=1)[:, -most:]
        return _tile_rows(anchors, ids, np.repeat(np.arange(len(keys)), keys.shape[1]), keys.ravel())
    return run


def _window_negatives(most: int, low: int, high: int):
    """A tile's first ``most`` negatives of every positive's window; ``positives`` holds the anchors' positive scores."""
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, keys = _keys(anchors, rows, False)
        keys, n = np.sort(keys, axis=1), len(ids)
        lists = anchors["positives"].combine_chunks()
        owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        score = lists.flatten().to_numpy(zero_copy_only=False)
        share = lambda x, percent: x // 100 * percent + x % 100 * percent // 100  # rounded down, without overflow
        least, top = -share(-score, low), share(score, high)
        end = np.array([np.searchsorted(keys[a], (t + 1) * n) for a, t in zip(owner, top)], np.int64)
        at = end[:, None] - 1 - np.arange(most)
        found = keys[owner[:, None], np.maximum(at, 0)]
        keep = (at >= 0) & (found > NEVER) & (found >= (least * n)[:, None])
        return _tile_rows(anchors, ids, np.broadcast_to(owner[:, None], keep.shape)[keep], found[keep])
    return run


def _over_tiles(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], run) -> DataFrame:
    """``run`` on every tile of anchors and rows."""
    blocks = [max(1, math.ceil(n / most)) for n, most in zip(sizes, (ANCHOR_TILE, ROW_TILE))]
    of = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    left = anchors.select("*", of(blocks[0]).alias("a"), every(blocks[1]).alias("r"))
    right = rows.select("*", of(blocks[1]).alias("r"), every(blocks[0]).alias("a"))
    return left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(run, "anchor_id bigint, score bigint, id bigint")


MINED = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def _fill_windows(most: int, low: int, high: int):
    """Read (anchor_id, score, negative, id), sorted by anchor and falling score, and pair positives with negatives."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []  # of this anchor: [positive's id, its score, negatives found]
        for batch in batches:
            out = []
            for a, score, negative, row in zip(*(c.to_pylist() for c in batch.columns)):
                if a != anchor:
                    anchor, windows = a, []
                if not negative:
                    windows.append([row, score, 0])
                    continue
                for window in windows:
                    positive, p, n = window
                    if n < most and low * p <= 100 * score <= high * p:
                        window[2] = n + 1
                        out.append((a, positive, n + 1, row, p, score))
            columns = zip(*out) if out else [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i == 2 else pa.int64()) for i, c in enumerate(columns)],
                                             names=[f.split()[0] for f in MINED.split(", ")])
    return run


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
                        scale: int = 256, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """The first ``negatives`` hard negatives for each anchor and each of its first ``positives`` positives.

    Components become ``floor(scale * x)``, and a score is the inner product of two such vectors; it must lie
    within 2**50 of zero.  Higher scores come first, then smaller ids.  A negative's score lies between ``low`` and ``high`` per cent of the
    positive's.  ``is_anchor`` is a condition on ``rows``.  Null and non-finite vectors, null ids and labels take no
    part; of repeated ids one row counts; shorter vectors end in zeros.  Anchors without a
    positive, and positives without a hard negative, give no row, nor does an empty table.
    """
    chosen = rows.where(is_anchor).select(F.col(key).cast("bigint").alias("id")).distinct()
    vectors = cut_lineage(whole_vectors(rows, key, label, vector, scale))
    anchors = cut_lineage(vectors.join(chosen, "id", "left_semi"))
    sizes = anchors.count(), vectors.count()
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    best = cut_lineage(_over_tiles(anchors, vectors, sizes, _best_positives(positives)).withColumn(
        "place", F.row_number().over(first)).where(F.col("place") <= positives).drop("place"))
    scores = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("positives"))
    found = _over_tiles(anchors.join(scores, "id"), vectors, sizes, _window_negatives(negatives, low, high))
    kinds = best.select("anchor_id", "score", F.lit(False).alias("negative"), "id").union(
        found.select("anchor_id", "score", F.lit(True), "id"))
    # Positives lead negatives of the same score, so a window is open before its first negative comes.
    stream = kinds.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "id")
    return stream.mapInArrow(_fill_windows(negatives, low, high), MINED)
