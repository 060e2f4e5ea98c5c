"""Packing tokenised documents into training sequences by length patterns.

Documents are tokenised once, where they lie.  Only the histogram of piece lengths
(one count per length, so at most ``SEQUENCE`` numbers) reaches Spark's driver.  It
fits repeat counts of few-document patterns that fill a sequence exactly to the
histogram by non-negative least squares, rounds them down, and packs what is left by
best fit, all on counts.  Pieces then find their place by their rank among pieces of
equal length.
"""

from __future__ import annotations

import base64
import os
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastegrid.llm.texts import numbered, read_documents, with_text_columns
from tastegrid.operators.common import cut_lineage
from tastegrid.session import shuffle_partitions

SEQUENCE = 2048
#: How the byte-level vocabulary splits texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 0
#: The vocabulary's one special token, which keeps its id where a text spells it out.
SPECIAL = {"<|endoftext|>": 50256}


def load_encoder(folder: str):
    """The 50k byte-level vocabulary from its rank file, with its special token."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def cut_document(n_ids: int, most: int = SEQUENCE) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a first that may be shorter."""
    first = n_ids % most or most
    return [(0, first), *((start, most) for start in range(first, n_ids, most))]


def _piece_maker(folder: str, most: int):
    def make():
        encode = load_encoder(folder).encode

        def pieces(texts):
            out = []
            for text in texts.to_pylist():
                ids = np.array([*encode(text, allowed_special="all"), END_ID], "<u4")
                out.append([{"start": a, "length": n, "ids_crc32": zlib.crc32(ids[a:a + n])}
                            for a, n in cut_document(len(ids), most)])
            return {"pieces": out}
        return pieces
    return make


def fill_patterns(counts: np.ndarray, per_length: int = 6) -> np.ndarray:
    """Patterns (rows of four lengths, 0 for none) that fill a sequence exactly from lengths that occur.

    For each longest length: its complement, and evenly spaced choices of a second
    and third length.
    """
    most = len(counts) - 1
    have = np.flatnonzero(counts[:most])
    found = []
    for a in have[have > 0]:
        rest = most - a
        if rest <= a and counts[rest]:
            found.append((a, rest, 0, 0))
        seconds = have[(have <= min(a, rest - 1)) & (2 * have >= rest)]
        seconds = seconds[counts[rest - seconds] > 0]
        for b in seconds[np.linspace(0, len(seconds) - 1, min(per_length, len(seconds))).astype(int)]:
            found.append((a, b, rest - b, 0))
            c = have[np.searchsorted(have, (rest - b) / 2)] if rest - b > 1 and have[-1] >= (rest - b) / 2 else 0
            if 0 < c < rest - b and counts[rest - b - c]:
                found.append((a, b, c, rest - b - c))
    return np.array(found, np.int64).reshape(-1, 4)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern so that their lengths add up to ``counts``.

    Multiplicative updates keep the repeats positive and lower the squared error each round.
    """
    used = (patterns > 0).astype(float)
    target = counts.astype(float)
    target[0] = 0
    wanted = (target[patterns] * used).sum(1)
    repeats = np.full(len(patterns), target.sum() / max(1, used.sum()))
    for _ in range(rounds):
        made = np.bincount(patterns.ravel(), (used * repeats[:, None]).ravel(), len(counts))
        repeats *= wanted / np.maximum((made[patterns] * used).sum(1), 1e-9)
    return repeats


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with their repeats, which together use every piece of ``counts`` once.

    ``counts[n]`` is the number of pieces of length n; its last index is the sequence length.
    """
    most, left, plan = len(counts) - 1, counts.copy(), []
    if left[most]:
        plan.append(((most,), int(left[most])))
        left[most] = 0
    patterns = fill_patterns(left)
    if len(patterns):
        repeats = np.floor(fit_repeats(patterns, left)).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable"):
            lengths, times = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
            n = int(min(repeats[i], (left[lengths] // times).min()))
            if n:
                left[lengths] -= n * times
                plan.append((tuple(int(x) for x in patterns[i] if x), n))
    # Best fit, longest first, on groups of equal sequences: open[s] has (pattern, repeats) with room s.
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    spaces = np.zeros(most + 1, bool)
    for length in np.flatnonzero(left)[::-1].tolist():
        need = int(left[length])
        while need:
            fits = np.flatnonzero(spaces[length:])
            if len(fits):
                space = int(fits[0]) + length
                pattern, n = room[space].pop()
                taken = min(n, need)
                if n > taken:
                    room[space].append((pattern, n - taken))
                spaces[space] = bool(room[space])
                groups = [((*pattern, length), taken)]
                need -= taken
            else:
                full, rest = divmod(need, most // length)
                groups = [((length,) * (most // length), full), ((length,) * rest, 1)] if rest else [((length,) * (most // length), full)]
                need = 0
            for pattern, n in groups:
                if n:
                    space = most - sum(pattern)
                    room.setdefault(space, []).append((pattern, n))
                    spaces[space] = True
    return plan + [group for groups in room.values() for group in groups]


def places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank, sequence of rank 0, offset): where the pieces of each length go, by rank."""
    used: dict[int, int] = {}
    out, sequence = [], 0
    for pattern, n in plan:
        offset = 0
        for length in pattern:
            rank = used.get(length, 0)
            out.append((length, rank, rank + n - 1, sequence - rank, offset))
            used[length] = rank + n
            offset += length
        sequence += n
    return out


def pack_documents(docs: DataFrame, tokenizers: str, most: int = SEQUENCE, key: str | None = None) -> DataFrame:
    """Every document's pieces with their place in a sequence of at most ``most`` ids.

    A document is its ids and an end id; a null or empty text is the end id alone.
    Only documents longer than a sequence are cut.  ``tokenizers`` is the folder of
    the vocabulary files, present on every machine.  Returns row, doc_id, piece,
    start, length, ids_crc32, sequence_id and offset.  Repeated rows are packed like
    any others; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    tokens = with_text_columns(numbered(docs, key, "doc_id", "text"), ["row", "doc_id"],
                               "pieces array<struct<start: bigint, length: bigint, ids_crc32: bigint>>",
                               _piece_maker(tokenizers, most))
    pieces = cut_lineage(tokens.select("row", "doc_id", F.posexplode("pieces").alias("piece", "at")).select(
        "row", "doc_id", "piece", "at.*"))
    # Ranks among equal lengths, counted in parts so that no common length meets in one task.
    parts = shuffle_partitions(spark)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("row", "piece"), F.lit(parts)))
    sizes = cut_lineage(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    before = sizes.withColumn("before", F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).na.fill(0, ["before"])
    ranked = pieces.withColumn("in_part", F.row_number().over(
        Window.partitionBy("length", "part").orderBy("row", "piece")) - 1).join(
        before.drop("n"), ["length", "part"]).withColumn("rank", F.col("before") + F.col("in_part"))
    counts = np.zeros(most + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():  # at most one row per length
        counts[length] = n
    plan = spark.createDataFrame(places(plan_sequences(counts)),
                                 "length bigint, low bigint, high bigint, base bigint, offset bigint")
    # At most some dozens of rows per length, whatever the corpus holds, so every task can have the plan.
    return ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & F.col("rank").between(F.col("low"), F.col("high"))).select(
        "row", "doc_id", "piece", "start", ranked["length"], "ids_crc32", (F.col("base") + F.col("rank")).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 ids; ``tokenizers`` defaults to TOKENIZER_DIR."""
    return pack_documents(read_documents(spark, folder), tokenizers or os.environ["TOKENIZER_DIR"]).drop("row")
