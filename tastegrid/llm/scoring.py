"""Scoring texts by a subword lattice.

A word has many segmentations into pieces of an existing vocabulary.  The model's
probability of a text is the sum over all of them, found by a forward recursion in log space.
Piece weights start from the vocabulary's own scores and are re-estimated on the training
documents.  A word's probability does not depend on its neighbours, so each distinct
word is worked out once, whatever its frequency.

Words are coded per block of documents.  A block ships each of its distinct words once
to be counted and scored, and gets the values back for all its documents.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.texts import numbered, read_documents, slices
from tastegrid.operators.common import cut_lineage

#: Documents whose id has this remainder are held out.
FOLDS, HELD_OUT = 7, 2
#: How many pieces the vocabulary's own scores count as, beside those seen in training.
PRIOR = 1000.0
ROUNDS = 2
#: Characters whose segmentations are summed at a time.
GROUP = 16384
MARK = "▁"  # stands before a word in the vocabulary


def load_pieces(folder: str) -> dict[str, float]:
    """Pieces of the 32k vocabulary with their probabilities by Zipf's law, as its scores are ranks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i))]
    weights = {model.id_to_piece(i): 1 / (2 - model.get_score(i)) for i in ids}
    total = sum(weights.values())
    return {piece: weight / total for piece, weight in weights.items()}


class Lattice:
    """All segmentations of words into weighted pieces, many words of one length at a time.

    ``weights`` holds log weights.  A character that is no piece is spelled in bytes.
    """

    def __init__(self, weights: dict[str, float]):
        self.weights, self.names = weights, list(weights)
        self.log = np.array([*weights.values(), -np.inf])  # the last stands for pieces that don't exist
        self.longest = max(map(len, self.names))
        self.seen, self.tables = np.zeros(1 << 22, bool), []
        for n in range(1, self.longest + 1):
            places = np.array([i for i, name in enumerate(self.names) if len(name) == n], np.int64)
            keys = self._keys(_points([self.names[i] for i in places], n).T, n)[-1][0] if len(places) else np.zeros(0, np.uint64)
            order = np.argsort(keys)
            self.tables.append((keys[order], places[order]))
            self.seen[keys >> np.uint64(42)] = True

    @staticmethod
    def _keys(points: np.ndarray, longest: int) -> list[np.ndarray]:
        """For each length up to ``longest``: a 64-bit key of the stretch that starts at each place of ``points`` (place, word)."""
        keys, out = np.zeros(points.shape, np.uint64), []
        for n in range(1, min(longest, len(points)) + 1):
            keys = (keys[:len(points) - n + 1] ^ (points[n - 1:] + np.uint64(n))) * np.uint64(0x9E3779B97F4A7C15)
            keys = keys ^ (keys >> np.uint64(31))
            out.append(keys * np.uint64(0xD6E8FEB86659FD93))
        return out

    def _edges(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, dict[int, tuple]]:
        """Pieces and log weights by start, length less one and word; and the bytes behind places past the vocabulary."""
        points = _points(words, len(words[0])).T.copy()
        keys, none = self._keys(points, self.longest), len(self.names)
        found = np.full((len(points), len(keys), len(words)), none)
        for n, (key, (table, places)) in enumerate(zip(keys, self.tables)):
            start, word = np.nonzero(self.seen[key >> np.uint64(42)]) if len(table) else ((), ())
            if len(start):
                mine = key[start, word]
                at = np.minimum(np.searchsorted(table, mine), len(table) - 1)
                found[start, n, word] = np.where(table[at] == mine, places[at], none)
        spelled, log = {}, self.log
        unknown = np.unique(points[found[:, 0] == none])
        if len(unknown):
            spelled = {none + 1 + k: tuple(f"<0x{b:02X}>" for b in chr(c).encode("utf-8", "replace")) for k, c in enumerate(unknown.tolist())}
            log = np.append(log, [sum(self.weights[p] for p in pieces) for pieces in spelled.values()])
            start, word = np.nonzero(found[:, 0] == none)
            found[start, 0, word] = none + 1 + np.searchsorted(unknown, points[start, word])
        return found, log[found], spelled

    def _forward(self, log: np.ndarray) -> np.ndarray:
        """Log sums over the segmentations of what lies before each place."""
        n, longest, words = log.shape
        out = np.zeros((n + 1, words))
        for end in range(1, n + 1):
            lengths = np.arange(min(end, longest))
            out[end] = _log_sum(log[end - 1 - lengths, lengths] + out[end - 1 - lengths])
        return out

    def _groups(self, words: list[str], longest: int):
        """Places of the words of each length up to ``longest``, some thousand characters at a time."""
        sizes = np.array([len(w) for w in words])
        order = np.argsort(sizes, kind="stable")
        order = order[sizes[order] <= longest]
        for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            step = max(1, GROUP // sizes[same[0]]) if len(same) else 1
            for i in range(0, len(same), step):
                yield same[i:i + step]

    def scores(self, words: list[str]) -> np.ndarray:
        """The log weight of each word, summed over its segmentations."""
        words = [MARK + w for w in words]
        out = np.zeros(len(words))
        for places in self._groups(words, GROUP):
            out[places] = self._forward(self._edges([words[i] for i in places])[1])[-1]
        for i in (i for i, w in enumerate(words) if len(w) > GROUP):
            out[i] = self._long_score(words[i])
        return out

    def _long_score(self, word: str) -> float:
        """The same for a word of any length, holding only a stretch of it."""
        last, step = np.zeros(1), GROUP // 2
        for begin in range(0, len(word), step):
            # Edges that end in this stretch may start before it.
            early = min(begin, self.longest)
            log = self._edges([word[begin - early:begin + step]])[1][:, :, 0]
            sums = np.append(last[len(last) - early - 1:], np.zeros(len(log) - early))
            for end in range(early + 1, len(log) + 1):
                lengths = np.arange(min(end, log.shape[1]))
                sums[end] = _log_sum(log[end - 1 - lengths, lengths] + sums[end - 1 - lengths])
            last = sums
        return float(last[-1])

    def expected_pieces(self, words: list[str], times: list[int]) -> dict[str, float]:
        """How often each piece is used, over all segmentations of the counted words.

        Words beyond GROUP characters are counted stretch by stretch.
        """
        parts = [(w[i:i + GROUP], n) for w, n in ((MARK + w, n) for w, n in zip(words, times)) for i in range(0, len(w), GROUP)]
        words, times = [w for w, _ in parts], np.array([n for _, n in parts], float)
        total, bytewise = np.zeros(len(self.names) + 1), defaultdict(float)
        for places in self._groups(words, GROUP):
            if not len(places):
                continue
            found, log, spelled = self._edges([words[i] for i in places])
            forward = self._forward(log)
            backward = np.zeros_like(forward)
            for start in range(len(log) - 1, -1, -1):
                ends = start + 1 + np.arange(min(log.shape[1], len(log) - start))
                through = log[start, :len(ends)] + backward[ends]
                backward[start] = _log_sum(through)
                share = times[places] * np.exp(forward[start] + through - forward[-1])
                used = np.bincount(found[start, :len(ends)].ravel(), share.ravel(), len(total))
                total += used[:len(total)]
                for k in np.flatnonzero(used[len(total):]):
                    for piece in spelled[len(total) + k]:
                        bytewise[piece] += used[len(total) + k]
        out = {self.names[i]: total[i] for i in np.flatnonzero(total[:-1])}
        return {p: out.get(p, 0.0) + bytewise.get(p, 0.0) for p in out.keys() | bytewise.keys()}


def _points(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length).astype(np.uint64)


def _log_sum(x: np.ndarray) -> np.ndarray:
    top = x.max(axis=0)
    return top + np.log(np.exp(x - top).sum(axis=0))


def _text(word: bytes) -> str:
    return word.decode("utf-8", "replace")


def train_pieces(words: DataFrame, ends: int, vocabulary: dict[str, float]) -> tuple[dict[str, float], float]:
    """Log weights of the pieces and of a text's end, re-estimated on ``words`` (word, n).

    Tasks return one sum per piece, so what reaches Spark's driver is bounded by the vocabulary.
    """
    weights, end = {p: math.log(w) for p, w in vocabulary.items()}, 0.0
    for _ in range(ROUNDS):
        def count(batches: Iterator[pa.RecordBatch], weights: dict = weights) -> Iterator[pa.RecordBatch]:
            lattice, found = Lattice(weights), defaultdict(float)
            for batch in batches:
                for piece, n in lattice.expected_pieces([_text(w) for w in batch.column(0).to_pylist()], batch.column(1).to_pylist()).items():
                    found[piece] += n
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.float64())], names=["piece", "n"])
        seen = dict(words.mapInArrow(count, "piece string, n double").groupBy("piece").agg(F.sum("n")).collect())
        total = sum(seen.values()) + ends + PRIOR + 1
        weights = {p: math.log((seen.get(p, 0.0) + PRIOR * w) / total) for p, w in vocabulary.items()}
        end = math.log((ends + 1) / total)
    return weights, end


CODED = ("row bigint, doc_id bigint, held_out boolean, block bigint, codes array<int>, times array<int>, "
         "words array<binary>, trained array<bigint>")


def _code_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (row, doc_id, held_out, text) as codes of their distinct words; a block's first row lists its words."""
    from pyspark import TaskContext

    block = TaskContext.get().partitionId() << 32
    for whole in batches:
        for batch in slices(whole, 3):
            lists = pc.ascii_split_whitespace(pc.ascii_lower(batch.column(3)))
            lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            coded = lists.flatten().dictionary_encode()
            codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            docs = np.repeat(np.arange(len(lengths)), lengths)
            full = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False) > 0
            real = full[codes] if len(codes) else np.zeros(0, bool)
            n = max(1, len(full))
            keys, times = np.unique(docs[real] * n + codes[real], return_counts=True)
            offsets = np.searchsorted(keys, np.arange(len(lengths) + 1) * n)
            held = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            trained = np.bincount((keys % n)[~held[keys // n]], times[~held[keys // n]], n).astype(np.int64)
            offsets = pa.array(offsets, pa.int32())
            rest = [None] * (batch.num_rows - 1)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), batch.column(2), pa.array(np.full(batch.num_rows, block)),
                pa.ListArray.from_arrays(offsets, pa.array(keys % n, pa.int32())), pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32())),
                pa.array([coded.dictionary.cast(pa.binary()).to_pylist(), *rest], pa.list_(pa.binary())),
                pa.array([trained[:len(full)], *rest], pa.list_(pa.int64()))], names=[f.split()[0] for f in CODED.split(", ")])
            block += 1


def score_texts(docs: DataFrame, tokenizers: str, key: str | None = None) -> DataFrame:
    """Every document with the log10 probability of its text, by words and by the lattice.

    Texts are lower-cased (A-Z) and split into words at white space; an end follows.
    Documents whose CRC-32 of the id, as text, leaves ``HELD_OUT`` modulo ``FOLDS`` are
    scored but not learned from; a null id is learned from.  Returns row, doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score (add-one word frequencies) and score.  A null or blank text
    is an end alone; repeated rows count each time.  An empty table gives an empty result.
    """
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False))
    source = numbered(docs, key, F.col("doc_id").cast("bigint"), held.alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    coded = cut_lineage(source.mapInArrow(_code_words, CODED))
    listed = coded.where("words IS NOT NULL").select("block", F.posexplode(F.arrays_zip("words", "trained")).alias("code", "at")).select(
        "block", "code", F.col("at.words").alias("word"), F.col("at.trained").alias("n")).where("length(word) > 0")
    counts = cut_lineage(listed.groupBy("word").agg(F.sum("n").alias("n")))
    ends = coded.where("NOT held_out").count()
    known, words = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, types = words + ends, known + (ends > 0)
    weights, end = train_pieces(counts.where("n > 0"), ends, load_pieces(tokenizers))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(weights)
        for batch in batches:
            scores = lattice.scores([_text(w) for w in batch.column(0).to_pylist()]) / math.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=["word", "n", "weight"])

    weighed = cut_lineage(counts.mapInArrow(weigh, "word binary, n bigint, weight double"))
    values = listed.drop("n").join(weighed, "word").select(F.col("block").alias("of"), "code", "n", "weight")
    spread, last, last_end = math.log10(total + types + 1), math.log10(ends + 1), end / math.log(10)

    def add_up(rows: pa.Table, words: pa.Table) -> pa.Table:
        at = words["code"].to_numpy()
        n, weight = np.zeros(at.max(initial=0) + 1), np.zeros(at.max(initial=0) + 1)
        n[at], weight[at] = words["n"].to_numpy(), words["weight"].to_numpy()
        codes, times = (rows[c].combine_chunks().flatten().to_numpy() for c in ("codes", "times"))
        owner = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["codes"]).to_numpy())
        add = lambda values: np.bincount(owner, times * values, len(rows))
        tokens = add(np.ones(len(codes))) + 1
        return pa.table({
            "row": rows["row"], "doc_id": rows["doc_id"], "held_out": rows["held_out"], "n_tokens": tokens.astype(np.int64),
            "n_known": (add(n[codes] > 0) + (ends > 0)).astype(np.int64), "train_tokens": np.full(len(rows), total, np.int64),
            "base_score": add(np.log10(n[codes] + 1)) + last - tokens * spread, "score": add(weight[codes]) + last_end})

    return coded.drop("words", "trained").groupBy("block").cogroup(values.groupBy("of")).applyInArrow(
        add_up, "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def text_scores(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's probability; ``tokenizers`` defaults to TOKENIZER_DIR."""
    return score_texts(read_documents(spark, folder), tokenizers or os.environ["TOKENIZER_DIR"]).drop("row")
