"""Removing long strings that occur more than once, across and within documents.

Positions are ranked by strings of growing length, and drop out once theirs is unique
or long enough.  Ranking every byte would move many times the corpus in each round, so the rounds look at
anchors: of each window of ``LENGTH`` bytes, the 64-byte string with the least hash.
Equal windows have equal anchors, so no match is lost.

1. Anchors are ranked by their 64 bytes and, for those that repeat, by all the text that
   windows around them can reach.  Where even that repeats, so do all these windows.
2. Only where the short string repeats and the long one does not, at the ends of
   copied passages, are single windows compared.

Documents stay together in compressed blocks.  A block asks for the ranks of its strings by
their hashes and gets back those that occur elsewhere, in packed arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.texts import as_bytes, numbered, read_documents, slices
from tastegrid.operators.common import cut_lineage

LENGTH, CORE = 200, 64
SPAN = LENGTH - CORE + 1  # windows that can hold an anchor
#: Strings are compared in groups that stand for about this many bytes of text.
GROUP_BYTES = 48 << 20
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
#: What is known of an anchor: all its windows repeat; that, and others need its windows; its windows must be compared.
SETTLED, SHOWN, OPEN = 1, 2, 3


def anchors(data: bytes) -> list[tuple[int, int, int]]:
    """(place, first, last): each anchor and the starts of the windows that have it."""
    n = len(data)
    if n < LENGTH:
        return []
    words = np.ndarray((n - 7,), "<u8", data, strides=(1,))
    m = n - CORE + 1
    hashes = np.zeros(m, np.uint64)
    for i, at in enumerate(range(0, CORE, 8)):
        hashes = (hashes ^ words[at:at + m]) * MIX[i % 4]
        hashes ^= hashes >> np.uint64(32)
    # The least hash in each run of SPAN places, the first of equals, from minima up to and from each SPAN-th place.
    low = np.uint64(0xFFFFFFFF)
    placed = (hashes & ~low) | np.arange(m, dtype=np.uint64)
    grid = np.r_[placed, np.full(-m % SPAN, ~np.uint64(0))].reshape(-1, SPAN)
    up = np.minimum.accumulate(grid, 1).ravel()
    down = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
    least = (np.minimum(down[:m - SPAN + 1], up[SPAN - 1:m]) & low).astype(np.int64)
    first = np.flatnonzero(np.diff(least, prepend=-1))
    return list(zip(least[first].tolist(), first.tolist(), [*(first[1:] - 1).tolist(), len(least) - 1]))


def surroundings(data: bytes, place: int) -> int:
    """Hash of all that windows with this anchor can reach, and of where the text ends in it."""
    start, end = max(0, place - SPAN + 1), min(len(data), place + LENGTH)
    return xxhash.xxh3_64_intdigest(data[start:end], (place - start) * 1000 + end - place)


def _at_most_twice(keys: np.ndarray) -> np.ndarray:
    """Sorted rows without third and further copies."""
    keys = np.sort(keys)
    return keys[np.r_[np.ones(min(2, len(keys)), bool), keys[2:] != keys[:-2]]]


def _packs(block: int, keys: np.ndarray, by: np.ndarray, groups: int) -> pa.RecordBatch:
    """Rows (group, block, keys) of sorted ``keys``, dealt by the hashes ``by``."""
    group = (by >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(group, prepend=np.uint64(groups)))
    parts = [keys[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(keys)])]
    return pa.RecordBatch.from_arrays([pa.array(group[starts].astype(np.int64)), pa.array([block] * len(parts), pa.int64()),
                                       pa.array(parts, pa.binary())], names=["group", "block", "keys"])


PAIR = np.dtype([("core", "<u8"), ("around", "<u8")])
FOUND = np.dtype([("around", "<u8"), ("state", "u1")])


def _rank_anchors(rows: pa.Table) -> pa.Table:
    """Tell each block which of its anchors repeat, and how."""
    packs = [np.frombuffer(x, PAIR) for x in as_bytes(rows["keys"].combine_chunks())]
    pairs, owner = np.concatenate(packs), np.repeat(np.arange(len(packs)), [len(x) for x in packs])
    order = np.lexsort((pairs["around"], pairs["core"]))
    core, around, owner = pairs["core"][order], pairs["around"][order], owner[order]
    one = np.flatnonzero(np.r_[True, (core[1:] != core[:-1]) | (around[1:] != around[:-1])])
    copies = np.diff(np.r_[one, len(core)])
    same = np.flatnonzero(np.r_[True, core[one][1:] != core[one][:-1]])
    kinds = np.diff(np.r_[same, len(one)])  # different surroundings of each core
    mixed = np.repeat(kinds > 1, kinds)
    state = np.repeat(np.where(copies > 1, SETTLED, np.where(mixed, OPEN, 0)), copies)
    state[one[(copies > 1) & mixed]] = SHOWN  # one copy shows its windows to those with other surroundings
    return _answers(rows, owner, around, state)


def _answers(rows: pa.Table, owner: np.ndarray, keys: np.ndarray, state: np.ndarray) -> pa.Table:
    told = np.zeros(int((state > 0).sum()), FOUND)
    told["around"], told["state"] = keys[state > 0], state[state > 0]
    owner = owner[state > 0]
    told = told[np.argsort(owner, kind="stable")]
    ends = np.cumsum(np.bincount(owner, minlength=len(rows)))
    parts = [told[a:b].tobytes() for a, b in zip([0, *ends], ends)]
    answered = pa.table({"of": rows["block"], "found": pa.array(parts, pa.binary())})
    return answered.filter(pa.array([bool(p) for p in parts], pa.bool_()))


def _rank_windows(rows: pa.Table) -> pa.Table:
    packs = [np.frombuffer(x, "<u8") for x in as_bytes(rows["keys"].combine_chunks())]
    keys, owner = np.concatenate(packs), np.repeat(np.arange(len(packs)), [len(x) for x in packs])
    order = np.argsort(keys, kind="stable")
    keys, owner = keys[order], owner[order]
    twice = np.r_[False, keys[1:] == keys[:-1]]
    twice |= np.r_[twice[1:], False]
    return _answers(rows, owner, keys, twice.astype(np.uint8))


def _texts(row: dict) -> Iterator[bytes]:
    whole = zstandard.ZstdDecompressor().decompress(row["packed"])
    end = 0
    for size in row["sizes"]:
        yield whole[end:end + size]
        end += size


def _states(found: pa.Table) -> dict[int, int]:
    """The highest state that was told of each hash."""
    told = np.sort(np.concatenate([np.zeros(0, FOUND), *(np.frombuffer(x, FOUND) for x in found["found"].to_pylist())]), order=["around", "state"])
    return dict(zip(told["around"].tolist(), told["state"].tolist()))


def _window_hashes(data: bytes, first: int, last: int) -> list[int]:
    return [xxhash.xxh3_64_intdigest(data[p:p + LENGTH]) for p in range(first, last + 1)]


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    block = TaskContext.get().partitionId() << 32
    for whole in batches:
        for batch in slices(whole, 2):
            texts = as_bytes(batch.column(2))
            yield pa.RecordBatch.from_arrays([
                pa.array([block], pa.int64()), pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
                pa.array([batch.column(1).to_pylist()], pa.list_(pa.int64())), pa.array([[len(t) for t in texts]], pa.list_(pa.int64())),
                pa.array([zstandard.ZstdCompressor(level=3).compress(b"".join(texts))], pa.binary())],
                names=["block", "rows", "ids", "sizes", "packed"])
            block += 1


def _ask_anchors(groups: int) -> Callable:
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                pairs = np.array([(xxhash.xxh3_64_intdigest(data[p:p + CORE]), surroundings(data, p))
                                  for data in _texts(row) for p, _, _ in anchors(data)], PAIR)
                keys = _at_most_twice(pairs)
                yield _packs(row["block"], keys, keys["core"], groups)
    return ask


def _ask_windows(groups: int) -> Callable:
    def ask(blocks: pa.Table, found: pa.Table) -> pa.Table:
        out, states = [], _states(found)
        for row in blocks.to_pylist():
            keys = [h for data in _texts(row) for p, a, b in anchors(data) if states.get(surroundings(data, p), 0) >= SHOWN
                    for h in _window_hashes(data, a, b)]
            keys = _at_most_twice(np.array(keys, "<u8"))
            out.append(_packs(row["block"], keys, keys, groups))
        return pa.Table.from_batches(out, _packs(0, np.zeros(0, "<u8"), np.zeros(0, "<u8"), 1).schema)
    return ask


def cut_repeats(data: bytes, states: dict[int, int], repeated: dict[int, int]) -> tuple[bytes, int]:
    """What is left of ``data`` without its repeated windows, and how many runs were cut."""
    change = np.zeros(len(data) + 1, np.int32)
    for p, a, b in anchors(data):
        state = states.get(surroundings(data, p), 0)
        if state == OPEN:
            for start, h in enumerate(_window_hashes(data, a, b), a):
                if h in repeated:
                    change[start] += 1
                    change[start + LENGTH] -= 1
        elif state:
            change[a] += 1
            change[b + LENGTH] -= 1
    cut = np.cumsum(change[:-1]) > 0
    return np.frombuffer(data, np.uint8)[~cut].tobytes(), int((np.diff(cut.astype(np.int8), prepend=0) == 1).sum())


REPORT = "row bigint, doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def _cut_blocks(with_text: bool) -> Callable:
    def cut(blocks: pa.Table, found: pa.Table) -> pa.Table:
        kinds = found["kind"].to_numpy(zero_copy_only=False)
        states, repeated = (_states(found.filter(pa.array(kinds == k, pa.bool_()))) for k in ("anchor", "window"))
        out = []
        for row in blocks.to_pylist():
            for number, doc_id, data in zip(row["rows"], row["ids"], _texts(row)):
                kept, spans = cut_repeats(data, states, repeated)
                out.append((number, doc_id, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept if with_text else None))
        names = [f.split()[0] for f in REPORT.split(", ")]
        types = [pa.int64()] * 5 + [pa.string()]
        columns = list(zip(*out)) or [[]] * 7
        table = {n: pa.array(c, t) for n, c, t in zip(names, columns, types)}
        return pa.table(table | ({"kept": pa.array(columns[6], pa.binary())} if with_text else {}))
    return cut


def remove_repeats(docs: DataFrame, key: str | None = None, with_text: bool = False) -> DataFrame:
    """Every document without the bytes of 200-byte strings that also start anywhere else.

    Strings are judged on the whole input, in UTF-8, within documents; matches that overlap
    each other count.  Returns row, doc_id, n_bytes, n_removed, n_spans (maximal removed runs),
    kept_sha256 and, ``with_text``, kept (the bytes left; a cut may split a character).  Null
    texts are empty, repeated rows remove each other, and an empty table gives an empty result.
    """
    source = numbered(docs, key, F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = cut_lineage(source.mapInArrow(_pack_blocks, "block bigint, rows array<bigint>, ids array<bigint>, sizes array<bigint>, packed binary"))
    total = blocks.select(F.sum(F.expr("aggregate(sizes, 0L, (a, x) -> a + x)"))).first()[0] or 0
    groups = int(total // GROUP_BYTES) + 1
    asked, told = "group bigint, block bigint, keys binary", "of bigint, found binary"
    found = cut_lineage(blocks.mapInArrow(_ask_anchors(groups), asked).groupBy("group").applyInArrow(_rank_anchors, told))
    windows = blocks.groupBy("block").cogroup(found.groupBy("of")).applyInArrow(_ask_windows(groups), asked)
    repeated = cut_lineage(windows.groupBy("group").applyInArrow(_rank_windows, told))
    answers = found.withColumn("kind", F.lit("anchor")).union(repeated.withColumn("kind", F.lit("window")))
    return blocks.groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(
        _cut_blocks(with_text), REPORT + (", kept binary" if with_text else ""))


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's repeated bytes and the digest of what is left."""
    return remove_repeats(read_documents(spark, folder)).drop("row")
