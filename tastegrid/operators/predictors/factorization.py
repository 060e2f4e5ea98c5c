"""Matrix-factorisation predictors: one alternating solver for all three.

- Biased MF: ``mu + b_u + b_i + p_u . q_i`` on top of the baseline's biases.
- SVD++: ``mu + b_u + b_i + q_i . (p_u + |N(u)|^-1/2 sum_j y_j)``, the same with a
  vector y for every restaurant that a user rated.
- NMF: ratings shifted onto [0, 20], with factors that are never negative; no biases.

Each epoch solves every user's vector from the restaurants' factors, where the user's
ratings lie, and then every restaurant's factors from sums over its raters.  Tasks add
those sums up for their own users and Spark adds the tasks' rows, so a restaurant that
everybody rates costs no more than any other.  Ids may be any long.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.columns import SCALE_MIN
from tastegrid.operators.common import PART, cut_lineage, of_part, with_part
from tastegrid.operators.predictors.base import RatingModel, part_moments
from tastegrid.operators.predictors.baseline import BaselineModel, fit_baseline
from tastegrid.operators.predictors.user_rows import spread_by_user

#: Numbers that a task holds for its restaurants' sums before it hands them on.
HELD = 1 << 25
#: Factors of all restaurants together, in numbers, that travel to every task.
SHIPPED = 1 << 22
#: Multiplicative updates per non-negative solve.
UPDATES = 40
#: Numbers of users' normal matrices that are updated at a time: few enough for a processor's cache.
NORMALS = 1 << 17


@dataclass(frozen=True)
class Shape:
    """What is fitted: number of factors, ridge per rating, and the kind of model."""

    factors: int
    reg: float
    implicit: bool = False
    nonnegative: bool = False


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(float)


def _nonnegative_users(sizes: np.ndarray, e: np.ndarray, q: np.ndarray, shape: Shape) -> np.ndarray:
    """Multiplicative updates from each user's normal matrix, made once, so that no update goes over the ratings again."""
    f = shape.factors
    starts = np.cumsum(sizes) - sizes
    w, wanted = np.ones((len(sizes), f)), np.add.reduceat(q * e[:, None], starts)
    step = max(1, NORMALS // (f * f))
    for some in (slice(a, a + step) for a in range(0, len(sizes), step)):
        normal = np.empty((len(sizes[some]), f, f))
        for n in np.unique(sizes[some]):
            same = np.flatnonzero(sizes[some] == n)
            mine = q[starts[some][same][:, None] + np.arange(n)]
            normal[same] = mine.transpose(0, 2, 1) @ mine
        normal[:, np.arange(f), np.arange(f)] += shape.reg * sizes[some, None]
        for _ in range(UPDATES):
            w[some] *= wanted[some] / ((normal @ w[some, :, None])[:, :, 0] + 1e-12)
    return w


def solve_users(sizes: np.ndarray, e: np.ndarray, q: np.ndarray, y: np.ndarray, shape: Shape) -> np.ndarray:
    """One vector per user from the user's consecutive rows of ``e`` (targets), ``q`` and ``y``."""
    starts = np.cumsum(sizes) - sizes
    if shape.nonnegative:
        return _nonnegative_users(sizes, e, q, shape)
    w = np.zeros((len(sizes), shape.factors))
    for n in np.unique(sizes):
        same = np.flatnonzero(sizes == n)
        at = starts[same][:, None] + np.arange(n)
        mine, rest = q[at], e[at]
        if shape.implicit:
            w[same] = y[at].sum(1) / np.sqrt(n)
            rest = rest - (mine @ w[same][:, :, None])[:, :, 0]
        turned = mine.transpose(0, 2, 1)
        if n < shape.factors:  # the same ridge solution from the smaller system
            inner = np.linalg.solve(mine @ turned + shape.reg * n * np.eye(n), rest[:, :, None])
            w[same] += (turned @ inner)[:, :, 0]
        else:
            w[same] += np.linalg.solve(turned @ mine + shape.reg * n * np.eye(shape.factors), turned @ rest[:, :, None])[:, :, 0]
    return w


@dataclass(frozen=True)
class Factors:
    """The restaurants' factors by rising slot, where they are few enough to travel to every task."""

    slots: np.ndarray
    q: np.ndarray
    y: np.ndarray


def _solved(batch: pa.RecordBatch, shape: Shape, known: Factors | None):
    """A batch's users: number of ratings, and per rating slot, target, q; and the users' vectors.

    The factors are those ``known``, or lie beside each rating.
    """
    cells = batch.column(2)
    sizes = cells.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = cells.flatten()
    slots = flat.field("slot").to_numpy(zero_copy_only=False)
    e = flat.field("e").to_numpy(zero_copy_only=False).astype(float)
    if known:
        at = np.searchsorted(known.slots, slots)
        q, y = known.q[at], known.y[at] if shape.implicit else None
    else:
        q, y = (_matrix(flat.field(c), shape.factors) for c in "qy")
    return sizes, slots, e, q, solve_users(sizes, e, q, y, shape)


def _user_vectors(shape: Shape, known: Factors | None):
    def vectors(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(_solved(batch, shape, known)[-1]))],
                                                 names=[PART, "user_id", "w"])
    return vectors


def _item_sums(shape: Shape, known: Factors | None):
    """Per restaurant and factor k: row k of the normal matrix, then its right side, y's gradient, y's curvature and the raters."""
    f = shape.factors

    def rows(held):
        sums = np.concatenate(list(held.values()))
        return pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.fromiter(held, np.int64), f)), pa.array(np.tile(np.arange(f, dtype=np.int32), len(held))),
            pa.array(list(sums))], names=["slot", "k", "sums"])

    def sums(batches):
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes, items, e, q, w = _solved(batch, shape, known)
            of = np.repeat(np.arange(len(sizes)), sizes)
            extra = np.zeros((len(sizes), f + 1))
            if shape.implicit:
                starts = np.cumsum(sizes) - sizes
                off = e - (q * w[of]).sum(1)
                extra[:, :f] = np.add.reduceat(q * off[:, None], starts) / np.sqrt(sizes)[:, None]
                extra[:, f] = np.add.reduceat((q * q).sum(1), starts)
            order = np.argsort(items, kind="stable")
            found, first = np.unique(items[order], return_index=True)
            for item, rated in zip(found.tolist(), np.split(order, first[1:])):
                mine, more = w[of[rated]], extra[of[rated]].sum(0)
                new = np.column_stack([mine.T @ mine, mine.T @ e[rated], more[:f], np.full(f, more[f]), np.full(f, float(len(rated)))])
                held[item] = held[item] + new if item in held else new
                if len(held) * f * (f + 4) > HELD:
                    yield rows(held)
                    held = {}
        if held:
            yield rows(held)
    return sums


def _solve_items(shape: Shape):
    """New factors from the summed rows, and a step of y that never raises the error.

    The step divides y's gradient by a bound on its curvature over all restaurants at once.
    """
    f = shape.factors

    def solve(batches):
        for batch in batches:
            out_q, out_y = [], []
            for rows, q, y in zip(batch.column(1), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                sums = _matrix(rows.values.field("sums"), f + 4)
                normal, right, slope, bend, n = sums[:, :f], sums[:, f], sums[:, f + 1], sums[0, f + 2], sums[0, f + 3]
                if shape.nonnegative:
                    q = np.array(q)
                    for _ in range(UPDATES):
                        q = q * right / (normal @ q + shape.reg * n * q + 1e-12)
                else:
                    q = np.linalg.solve(normal + shape.reg * n * np.eye(f), right)
                y = np.array(y)
                out_q.append(q)
                out_y.append(y + (slope - shape.reg * n * y) / (bend + shape.reg * n) if shape.implicit else y)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out_q, pa.list_(pa.float64())),
                                              pa.array(out_y, pa.list_(pa.float64()))], names=["slot", "q", "y"])
    return solve


def factorise(cells: DataFrame, shape: Shape, epochs: int, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """(part, user_id, w) and (part, item_id, q) with ``w . q`` close to ``e`` in ``cells`` (part, user_id, item_id, e).

    Each user's cells are gathered into one row once.  While the factors are small they travel to
    the tasks with each epoch, so that only the restaurants' sums are shuffled; larger ones are joined to the cells.
    """
    f = shape.factors
    slots = cut_lineage(cells.select(PART, "item_id").distinct().withColumn("slot", F.monotonically_increasing_id()))
    rows = cut_lineage(spread_by_user(cells.join(slots, [PART, "item_id"])).groupBy(PART, "user_id").agg(
        F.collect_list(F.struct("slot", F.col("e").cast("double").alias("e"))).alias("cells")))
    few = slots.count() * f <= SHIPPED
    # The start is a hash of the restaurant and the factor's number: the same in every run.
    draw = F.transform(F.sequence(F.lit(1), F.lit(f)), lambda k: F.shiftrightunsigned(
        F.xxhash64("item_id", k, F.lit(seed)), 11) / float(1 << 53) - (0.0 if shape.nonnegative else 0.5))

    def held(state: DataFrame) -> tuple[DataFrame, DataFrame, Factors | None]:
        """The restaurants' state, computed; the users' rows to go with it, and the factors where those don't hold them."""
        if few:
            table = state.toArrow().sort_by("slot")
            known = Factors(table["slot"].to_numpy(), *(_matrix(table[c].combine_chunks(), f) for c in "qy"))
            return cells.sparkSession.createDataFrame(table), rows, known
        state = cut_lineage(state)
        single = rows.select(PART, "user_id", F.explode("cells").alias("cell")).select(PART, "user_id", "cell.*")
        return state, single.join(state, "slot").groupBy(PART, "user_id").agg(F.collect_list(F.struct("slot", "e", "q", "y")).alias("cells")), None

    items, users, known = held(slots.select("slot", draw.alias("q"), F.array_repeat(F.lit(0.0), f).alias("y")))
    total = F.array(*(F.sum(F.col("sums")[i]) for i in range(f + 4))).alias("sums")
    for _ in range(epochs):
        sums = users.mapInArrow(_item_sums(shape, known), "slot bigint, k int, sums array<double>").groupBy("slot", "k").agg(total)
        wanted = sums.groupBy("slot").agg(F.sort_array(F.collect_list(F.struct("k", "sums"))).alias("rows"))
        items, users, known = held(wanted.join(items, "slot").select("slot", "rows", "q", "y").mapInArrow(
            _solve_items(shape), "slot bigint, q array<double>, y array<double>"))
    users = cut_lineage(users.mapInArrow(_user_vectors(shape, known), f"{PART} int, user_id bigint, w array<double>"))
    return users, items.join(slots, "slot").select(PART, "item_id", "q")


@dataclass
class FactorModel(RatingModel):
    """Factors over the baseline's estimate, or over a fixed shift where there is no baseline."""

    means: list[float]
    users: DataFrame  # part, user_id, w
    items: DataFrame  # part, item_id, q
    baseline: BaselineModel | None = None
    shift: float = 0.0

    def estimate(self, pairs: DataFrame) -> DataFrame:
        scored = pairs.join(self.users, [PART, "user_id"], "left").join(self.items, [PART, "item_id"], "left").withColumn(
            "_dot", F.aggregate(F.zip_with("w", "q", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)).drop("w", "q")
        if self.baseline is None:
            return scored.withColumn("_raw", F.coalesce(F.col("_dot") - self.shift, of_part(self.means))).drop("_dot")
        scored = self.baseline.with_estimate(scored, "_b")
        return scored.withColumn("_raw", F.col("_b") + F.coalesce("_dot", F.lit(0.0))).drop("_dot", "_b")


def _over_baseline(train: DataFrame, shape: Shape, epochs: int, seed: int) -> FactorModel:
    train = with_part(train).select(PART, "user_id", "item_id", "rating")
    base = fit_baseline(train)
    left = base.with_estimate(train, "_b").withColumn("e", F.col("rating") - F.col("_b"))
    return FactorModel(base.means, *factorise(left, shape, epochs, seed), baseline=base)


def fit_biased_mf(train: DataFrame, factors: int = 100, epochs: int = 20, reg: float = 0.02, seed: int = 0) -> FactorModel:
    return _over_baseline(train, Shape(factors, reg), epochs, seed)


def fit_svdpp(train: DataFrame, factors: int = 20, epochs: int = 20, reg: float = 0.1, seed: int = 0) -> FactorModel:
    return _over_baseline(train, Shape(factors, reg, implicit=True), epochs, seed)


def fit_nmf(train: DataFrame, factors: int = 15, epochs: int = 50, reg: float = 0.06, seed: int = 0,
            shift: float = -SCALE_MIN) -> FactorModel:
    train = with_part(train)
    shifted = train.withColumn("e", F.col("rating") + F.lit(shift))
    return FactorModel(part_moments(train)[0], *factorise(shifted, Shape(factors, reg, nonnegative=True), epochs, seed), shift=shift)
