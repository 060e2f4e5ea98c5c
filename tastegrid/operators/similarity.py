"""User-user similarity with the best k kept while candidates stream past blocks of users.

All-pairs similarity is quadratic in users, but its shuffle and its results need not be.  Users who
ask are dealt into blocks, one per task; a task holds its block as a dense matrix and reads the
candidates in order of their ids, a few thousand at a time.  It keeps the k best for each user (or for each
user and requested item), so nothing but the answers leaves the task.  As every block needs all candidates, they
travel packed: a row holds a few thousand of them, compressed.

Where many candidates are equally similar, the lowest ids win.  So a user whose k neighbours all have
similarity 1 is settled: later candidates can't displace them.  Candidates are therefore read in several
passes over rising ids, and each pass serves only the users that are still open.  Users who fit one block per core
need no passes.

Similarities:

- ``msd``: 1 / (1 + mean squared difference over co-rated items); 0 without overlap.
- ``cosine``: dot product over co-rated items divided by the norms of *all*
  of each user's ratings (zero-filled vectors); 0 without overlap or for a
  zero norm.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.common import PART, attach_scalars, catalogue_array, cut_lineage, with_part

# Users of a block at most, and how many ratings, given or not, its matrix may have.
DEFAULT_TILE, MAX_CELLS = 1 << 14, 1 << 24
# A task compares so many of its users with so many candidates at once.
ROWS, COLUMNS = 512, 2048
# Candidates of the first pass and of any later one.
FIRST_PASS, LATER_PASS = 1 << 16, 1 << 19
RANK_DECIMALS = 12
# Similarities that round to the same RANK_DECIMALS differ by more than this only if one ranks higher.
TIE = 0.4 * 10 ** -RANK_DECIMALS


def sparse_vectors(v: DataFrame, items: DataFrame) -> DataFrame:
    """Per user: item indices (position in the sorted catalogue) and ratings, as lists.

    One bounded list per user (at most one rating per catalogue item), and per part where ``v`` has parts.
    """
    cat = catalogue_array(items).select("catalogue", "catalogue_size")
    indexed = attach_scalars(with_part(v).select(PART, "user_id", "item_id", "rating"), cat).select(
        PART, "user_id", (F.array_position("catalogue", F.col("item_id")) - 1).cast("int").alias("idx"), "rating",
        F.col("catalogue_size").cast("int").alias("m"))
    return indexed.groupBy(PART, "user_id").agg(
        F.collect_list("idx").alias("idx"), F.collect_list("rating").alias("val"), F.first("m").alias("m"))


def _dense(users: pa.RecordBatch | pa.Table, m: int) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices of users and items: ratings, 0 where unrated, and 1 where rated."""
    idx, val = (users[c].combine_chunks() if isinstance(users, pa.Table) else users[c] for c in ("idx", "val"))
    row = np.repeat(np.arange(len(idx)), idx.value_lengths().to_numpy(zero_copy_only=False))
    out = np.zeros((2, len(idx), m))
    out[0, row, idx.flatten().to_numpy()] = val.flatten().to_numpy()
    out[1, row, idx.flatten().to_numpy()] = 1.0
    return out[0], out[1]


def _similarity(metric: str, ru, mu, rv, mv):
    if metric == "msd":
        cnt = mu @ mv.T
        sq = (ru * ru) @ mv.T + mu @ (rv * rv).T - 2.0 * (ru @ rv.T)
        with np.errstate(divide="ignore", invalid="ignore"):
            s = np.where(cnt > 0, 1.0 / (1.0 + np.maximum(sq, 0.0) / np.where(cnt > 0, cnt, 1.0)), 0.0)
        return s
    if metric == "cosine":
        dot = ru @ rv.T
        nu = np.sqrt((ru * ru).sum(axis=1))
        nv = np.sqrt((rv * rv).sum(axis=1))
        den = np.outer(nu, nv)
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(den > 0, dot / np.where(den > 0, den, 1.0), 0.0)
    raise ValueError(f"unknown similarity {metric}")


def _sides(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table | None, pa.RecordBatch | None]]:
    """First the task's own users (side 0, which come first) as one table, then candidates, COLUMNS at a time."""
    own, told = [], False
    for batch in batches:
        n = int((batch["side"].to_numpy() == 0).sum())
        if n:
            own.append(batch.slice(0, n))
        if n < batch.num_rows and own:
            if not told:
                yield pa.Table.from_batches(own), None
                told = True
            for start in range(n, batch.num_rows, COLUMNS):
                yield None, batch.slice(start, COLUMNS)
    if own and not told:
        yield pa.Table.from_batches(own), None


class _Best:
    """The k best candidates so far for each user and requested item of a block; item -1 stands for any."""

    def __init__(self, users: pa.Table, metric: str, k: int, terms: Sequence[str]):
        self.users, self.metric, self.k, self.terms = users, metric, k, terms
        self.m = users["m"][0].as_py()
        self.ids = users["user_id"].to_numpy()
        self.ratings, self.rated = _dense(users, self.m)
        req = users["req"].combine_chunks()
        self.sizes = req.value_lengths().to_numpy(zero_copy_only=False)
        self.user, self.item = np.repeat(np.arange(len(req)), self.sizes), req.flatten().to_numpy()
        shape = (len(self.user), k)
        kept = lambda c, empty: (np.full(shape, empty) if users[c].null_count else users[c].combine_chunks().flatten().to_numpy().reshape(shape).copy())
        self.similarity, self.neighbour = kept("similarity", 0.0), kept("neighbour_id", np.iinfo(np.int64).max)
        self.values = np.stack([kept(f"best_{t}", 0.0) for t in terms], axis=2) if terms else np.zeros((*shape, 0))
        self.floor = np.zeros(len(self.user))
        self._raise(np.arange(len(self.user)))

    def _raise(self, slots: np.ndarray) -> None:
        """A candidate with a higher id than all before must exceed the floor to be among the best."""
        last = self.similarity[slots, -1]
        self.floor[slots] = np.where(last > 0, np.round(last, RANK_DECIMALS) + TIE, 0.0)

    def meet(self, batch: pa.RecordBatch) -> None:
        """Take in candidates, whose ids rise from call to call."""
        waiting = np.flatnonzero(self.floor < 1)
        if not len(waiting):
            return
        ids = batch["user_id"].to_numpy()
        ratings, rated = _dense(batch, self.m)
        values = [None if t == "val" else batch[t].to_numpy() for t in self.terms]
        users = np.unique(self.user[waiting])
        for start in range(0, len(users), ROWS):
            some = users[start:start + ROWS]
            s = _similarity(self.metric, self.ratings[some], self.rated[some], ratings, rated)
            at = np.minimum(np.searchsorted(ids, self.ids[some]), len(ids) - 1)
            own = np.flatnonzero(ids[at] == self.ids[some])
            s[own, at[own]] = 0.0  # never one's own neighbour
            low, high = np.searchsorted(self.user[waiting], [some[0], some[-1] + 1])
            slots = waiting[low:high]
            slots = slots[np.argsort(self.item[slots], kind="stable")]
            found = []
            for mine in np.split(slots, np.flatnonzero(np.diff(self.item[slots])) + 1):
                item, rows = self.item[mine[0]], np.searchsorted(some, self.user[mine])
                raters = np.flatnonzero(rated[:, item]) if item >= 0 else np.arange(len(ids))
                a, b = np.nonzero(s[np.ix_(rows, raters)] > self.floor[mine][:, None])
                b = raters[b]
                found.append((mine[a], s[rows[a], b], ids[b], np.stack([ratings[b, item] if v is None else v[b] for v in values], axis=1) if values else np.zeros((len(b), 0))))
            self._merge(*(np.concatenate(c) for c in zip(*found)))

    def _merge(self, slots: np.ndarray, similarity: np.ndarray, neighbour: np.ndarray, values: np.ndarray) -> None:
        """Rank by rounded similarity, then lower id, and keep the first k of each slot."""
        if not len(slots):
            return
        touched, k = np.unique(slots), self.k
        slots = np.concatenate([np.repeat(touched, k), slots])
        similarity = np.concatenate([self.similarity[touched].ravel(), similarity])
        neighbour = np.concatenate([self.neighbour[touched].ravel(), neighbour])
        values = np.concatenate([self.values[touched].reshape(len(touched) * k, -1), values]) if self.terms else values
        order = np.lexsort((neighbour, -np.round(similarity, RANK_DECIMALS), slots))
        first = np.searchsorted(slots[order], touched)
        keep = order[(first[:, None] + np.arange(k)).ravel()]
        self.similarity[touched], self.neighbour[touched] = similarity[keep].reshape(-1, k), neighbour[keep].reshape(-1, k)
        if self.terms:
            self.values[touched] = values[keep].reshape(len(touched), k, -1)
        self._raise(touched)

    def rows(self, names: Sequence[str]) -> Iterator[pa.RecordBatch]:
        """The users with their best, and whether a later candidate may still be among them."""
        ends = np.concatenate([[0], np.cumsum(self.sizes)])
        unsettled = np.bincount(self.user, self.floor < 1, len(self.ids)) > 0
        step = max(1, (1 << 20) // (self.k * max(1, int(self.sizes.max(initial=0)))))
        for start in range(0, len(self.ids), step):
            stop = min(start + step, len(self.ids))
            a, b = ends[start], ends[stop]
            lists = lambda x: pa.ListArray.from_arrays(pa.array((ends[start:stop + 1] - a) * self.k, pa.int32()), pa.array(x[a:b].ravel()))
            new = {"similarity": lists(self.similarity), "neighbour_id": lists(self.neighbour), "open": pa.array(unsettled[start:stop])}
            new |= {f"best_{t}": lists(self.values[:, :, i]) for i, t in enumerate(self.terms)}
            old = self.users.slice(start, stop - start).combine_chunks()
            yield pa.RecordBatch.from_arrays([new[c] if c in new else old[c].combine_chunks() for c in names], names=list(names))


def _blocks(n: int, tile: int, m: int, cores: int) -> int:
    """Blocks for ``n`` users: as few as a task's memory allows, but work for every core."""
    return max(1, math.ceil(n / max(1, min(tile, MAX_CELLS // max(1, m)))), min(cores, n // 64))


def _packed(candidates: DataFrame, numbers: Sequence[str]) -> DataFrame:
    """(part, user_id, n, pack): ``n`` candidates from ``user_id`` on, by rising id, with their ratings and ``numbers``.

    A pack is a compressed Arrow stream.  Packs of a part don't overlap.
    """
    width = COLUMNS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch[PART].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(parts)]
            for start in (at for a, b in zip(edges, edges[1:]) for at in range(a, b, width)):
                some = batch.slice(start, min(width, edges[np.searchsorted(edges, start, side="right")] - start))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, some.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(some)
                yield pa.RecordBatch.from_arrays([some[PART].slice(0, 1), some["user_id"].slice(0, 1), pa.array([len(some)], pa.int32()),
                                                  pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=[PART, "user_id", "n", "pack"])

    slim = candidates.select(F.col(PART).cast("int").alias(PART), F.col("user_id").cast("bigint").alias("user_id"), "idx", "val", *numbers)
    return slim.repartitionByRange(PART, "user_id").sortWithinPartitions(PART, "user_id").mapInArrow(
        pack, f"{PART} int, user_id bigint, n int, pack binary")


def _passes(candidates: DataFrame) -> list[DataFrame]:
    """Packed ``candidates`` cut by rising user_id."""
    n = candidates.agg(F.sum("n")).first()[0] or 0
    if n <= 4 * FIRST_PASS:
        return [candidates]
    shares = [FIRST_PASS / n] + [x / n for x in range(LATER_PASS, n - FIRST_PASS, LATER_PASS)]
    ends = sorted(set(candidates.agg(F.percentile_approx("user_id", shares)).first()[0]))
    ranges = zip([None, *ends], [*ends, None])
    return [candidates.where((F.lit(True) if a is None else F.col("user_id") > a) & (F.lit(True) if b is None else F.col("user_id") <= b)) for a, b in ranges]


def _nearest(queries: DataFrame, candidates: DataFrame, metric: str, k: int, tile: int, terms: Sequence[str] = ()) -> DataFrame:
    """For each query user and each item index in ``req``, the k most similar candidates who rated that item (-1: any).

    Returns (part, user_id, req_idx, rank, neighbour_id, similarity) and ``terms``: the neighbour's rating of the item, ``val``, or
    numbers of the neighbour.
    """
    cores = queries.sparkSession.sparkContext.defaultParallelism
    best = {"similarity": "array<double>", "neighbour_id": "array<bigint>", **{f"best_{t}": "array<double>" for t in terms}}
    kept = {PART: "int", "user_id": "bigint", "idx": "array<int>", "val": "array<double>", "m": "int", "req": "array<int>", **best}
    given = {"side": "int", "block": "int", **kept, "pack": "binary"}
    shaped = lambda df: df.select(*((F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in given.items()))
    names = [*kept, "open"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for own, others in _sides(batches):
            if own is not None:
                block = _Best(own, metric, k, terms)
            else:
                for pack in others["pack"]:
                    with pa.ipc.open_stream(pack.as_buffer()) as stream:
                        for some in stream:
                            block.meet(some)
        if block:
            yield from block.rows(names)

    waiting, settled = cut_lineage(queries.select(PART, "user_id", "idx", "val", "m", "req")), []
    packs = cut_lineage(_packed(candidates, [t for t in terms if t != "val"]))
    count = lambda: waiting.groupBy(PART).agg(F.count(F.lit(1)), F.max("m")).collect()
    asked = count()
    passes = [packs] if all(_blocks(n, tile, m, cores) <= cores for _, n, m in asked) else _passes(packs)
    for number, some in enumerate(passes, 1):
        sizes = count() if settled else asked
        if not sizes and settled:
            break
        n = _blocks(max((r[1] for r in sizes), default=0), tile, max((r[2] for r in sizes), default=1), cores)
        parts = max((r[0] for r in sizes), default=0) + 1
        own = waiting.withColumn("side", F.lit(0)).withColumn("block", F.col(PART) * n + F.pmod(F.xxhash64("user_id"), F.lit(n)))
        copies = some.withColumn("side", F.lit(1)).withColumn("block", F.explode(F.sequence(F.col(PART) * n, F.col(PART) * n + n - 1)))
        dealt = shaped(own).unionByName(shaped(copies.where(F.col(PART) < parts))).repartitionById(parts * n, F.col("block"))
        found = dealt.sortWithinPartitions("side", "user_id").mapInArrow(run, ", ".join(f"{c} {t}" for c, t in {**kept, "open": "boolean"}.items()))
        if number == len(passes):
            settled.append(found)
            break
        found = cut_lineage(found)
        settled.append(found.where(~F.col("open")))
        waiting = found.where("open").drop("open")
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more, allowMissingColumns=True)
    one = out.select(PART, "user_id", "req", F.posexplode(F.arrays_zip(*best)).alias("_at", "_one")).where(F.col("_one.similarity") > 0)
    return one.select(PART, "user_id", F.element_at("req", (F.col("_at") / k).cast("int") + 1).alias("req_idx"), (F.col("_at") % k + 1).alias("rank"),
                      "_one.neighbour_id", "_one.similarity", *(F.col(f"_one.best_{t}").alias(t) for t in terms))


def top_neighbours(query_vecs: DataFrame, cand_vecs: DataFrame, metric: str, k: int = 40,
                   tile: int = DEFAULT_TILE) -> DataFrame:
    """For each query user, the k most similar candidates with similarity > 0.

    Returns (user_id, rank, neighbour_id, similarity).
    """
    found = _nearest(query_vecs.withColumn("req", F.array(F.lit(-1))), cand_vecs, metric, k, tile)
    return found.select("user_id", "rank", "neighbour_id", "similarity")


def item_neighbours(query_vecs: DataFrame, cand_vecs: DataFrame, metric: str, k: int = 40,
                    tile: int = DEFAULT_TILE, terms: Sequence[str] = ("val",)) -> DataFrame:
    """For each query user and each requested item index in ``req``, the k most similar
    candidates who rated that item, with their rating of it, ``val``, and their own numbers, other columns of ``cand_vecs``.

    Returns (part, user_id, req_idx, rank, neighbour_id, similarity, *terms); parts never mix.
    """
    return _nearest(query_vecs, cand_vecs, metric, k, tile, terms)


def all_pairs(vecs: DataFrame, metric: str, tile: int = DEFAULT_TILE) -> DataFrame:
    """Every unordered pair (user_a < user_b) with a non-zero similarity.

    Blocks stand in a circle, and each meets itself and the half of the circle before it, so that two blocks meet
    once and all have the same work.
    """
    vecs = cut_lineage(vecs.select("user_id", "idx", "val", "m"))
    users, m = vecs.agg(F.count(F.lit(1)), F.max("m")).first()
    n = _blocks(users, tile, m or 1, 2 * vecs.sparkSession.sparkContext.defaultParallelism)
    placed = vecs.withColumn("home", F.pmod(F.xxhash64("user_id"), F.lit(n)).cast("int"))
    copies = placed.withColumn("_apart", F.explode(F.sequence(F.lit(0), F.lit(n // 2)))).withColumn(
        "block", F.pmod(F.col("home") + F.col("_apart"), F.lit(n))).where((F.col("_apart") * 2 < n) | (F.col("block") > F.col("home"))).drop("_apart")
    dealt = placed.withColumn("block", F.col("home")).withColumn("side", F.lit(0)).unionByName(copies.withColumn("side", F.lit(1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, others in _sides(batches):
            if own is not None:
                ids, (ratings, rated), home = own["user_id"].to_numpy(), _dense(own, own["m"][0].as_py()), own["home"][0].as_py()
                continue
            theirs, (r, x) = others["user_id"].to_numpy(), _dense(others, ratings.shape[1])
            inside = others["home"].to_numpy() == home
            for start in range(0, len(ids), ROWS):
                mine = ids[start:start + ROWS]
                s = _similarity(metric, ratings[start:start + ROWS], rated[start:start + ROWS], r, x)
                s[:, inside] *= mine[:, None] < theirs[inside]  # a block meets each of its own pairs twice
                a, b = np.nonzero(s)
                low, high = np.minimum(mine[a], theirs[b]), np.maximum(mine[a], theirs[b])
                yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high), pa.array(s[a, b])], names=["user_a", "user_b", "similarity"])

    return dealt.repartitionById(n, F.col("block")).sortWithinPartitions("side").mapInArrow(
        run, "user_a bigint, user_b bigint, similarity double")
