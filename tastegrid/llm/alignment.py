"""Aligning the tokens of two tokenizers over the same texts, by pointer jumping.

Both tokenizers cut a text's bytes.  Every token points to the token that overlaps it and
reaches farthest right; following pointers, doubled each round, leads all tokens between two common cuts to the same last
token, which names their group.  Overlapping tokens are linked, and each pair of ids is
counted over the whole corpus, which shows how one vocabulary translates to the other.

Links are coded per block of documents: a block sends each of its distinct pairs once to be
counted, and gets the counts back for all its documents.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.packing import load_encoder
from tastegrid.llm.texts import numbered, read_documents, slices
from tastegrid.operators.common import cut_lineage

#: Pairs of ids are written as ``a * PAIR_BASE + b``.
PAIR_BASE = 1 << 32
#: Bytes of text that are aligned at once; tokens and links take some hundred times as much memory.
BLOCK_BYTES = 1 << 20


def load_tokenizers(folder: str):
    """For each of the two vocabularies: a function from texts to lists of ids, and every id's bytes.

    The first encodes a space and the text; the second puts the space there itself.
    """
    import sentencepiece

    first = load_encoder(folder)
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    pieces = [(i, second.id_to_piece(i)) for i in range(second.get_piece_size())]
    return ((lambda texts: [first.encode_ordinary(" " + text) for text in texts],
             [first.decode_single_token_bytes(i) for i in range(first.n_vocab)]),
            (lambda texts: second.encode(texts, num_threads=1),
             [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]))


def last_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of A and of B, the last B token of its group.

    The arguments are the tokens' end offsets, rising, over the same bytes.
    """
    n = len(ends_a)
    over_b = np.searchsorted(ends_a, ends_b)  # the A token that reaches to or past each B token's end
    own = np.arange(n, n + len(ends_b))
    to = np.concatenate([n + np.searchsorted(ends_b, ends_a), np.where(ends_a[over_b] > ends_b, over_b, own) if n else own])
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            return to[:n] - n, to[n:] - n
        to = farther


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2**32 with their low bytes first, then all second bytes and so on, which compresses well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


class _Aligner:
    """Aligns blocks of texts; one per task, as it holds both vocabularies."""

    def __init__(self, folder: str):
        (self.encode_a, self.bytes_a), (self.encode_b, self.bytes_b) = load_tokenizers(folder)
        self.size_a, self.size_b = (np.array([len(b) for b in table]) for table in (self.bytes_a, self.bytes_b))
        # Written ids with what follows them: another id of the group, or the end of its A side or B side.
        written = lambda n, mark: [f"{i}{mark}".encode() for i in range(n)]
        a, b = len(self.bytes_a), len(self.bytes_b)
        self.written = np.array(written(a, ",") + written(a, "|") + written(b, ",") + written(b, ";"), object)

    def align(self, texts: list[str]) -> dict:
        """Per text: n_a, n_b, n_groups, n_links and groups_sha256; and the block's pairs, their times and packed links.

        ``links`` lists each text's number of distinct pairs, then for each the step from the
        text's pair before it, then how often it is linked there.
        """
        coded = []
        for at, (text, ids_a, ids_b) in enumerate(zip(texts, self.encode_a(texts), self.encode_b(texts))):
            whole = (" " + text).encode()
            if text and b"".join(map(self.bytes_a.__getitem__, ids_a)) == whole == b"".join(map(self.bytes_b.__getitem__, ids_b)):
                coded.append((at, ids_a, ids_b))
        docs, lists_a, lists_b = zip(*coded) if coded else ((), (), ())
        docs = np.array(docs, np.int64)
        flat = lambda lists: np.concatenate([np.array(x, np.int64) for x in lists]) if lists else np.zeros(0, np.int64)
        until = lambda lists: np.cumsum([0, *map(len, lists)])
        a, b, until_a, until_b = flat(lists_a), flat(lists_b), until(lists_a), until(lists_b)
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        last_a, last_b = last_tokens(ends_a, ends_b)

        # Groups are numbered along the block; a text ends one, so none crosses texts.
        last = last_b == np.arange(len(b))
        group_a, group_b = (np.cumsum(last)[x] - 1 for x in (last_a, last_b))
        every = np.arange(last.sum())
        closes_a = np.append(group_a[1:] != group_a[:-1], True)[:len(a)]
        line = np.zeros(len(a) + len(b), np.int64)
        line[np.arange(len(a)) + np.searchsorted(group_b, every)[group_a]] = a + closes_a * len(self.bytes_a)
        line[np.arange(len(b)) + np.searchsorted(group_a, every, "right")[group_b]] = b + 2 * len(self.bytes_a) + last * len(self.bytes_b)
        cuts, sums = until_a + until_b, [""] * len(texts)
        for doc, start, end in zip(docs.tolist(), cuts.tolist(), cuts[1:].tolist()):
            sums[doc] = hashlib.sha256(b"".join(self.written[line[start:end]].tolist())[:-1]).hexdigest()

        # An A token is linked to all B tokens from the one with its first byte to the one with its last.
        first_b = np.searchsorted(ends_b, ends_a - self.size_a[a], "right")
        times = np.searchsorted(ends_b, ends_a) - first_b + 1
        before = np.append(0, np.cumsum(times))
        linked_b = np.arange(before[-1]) + np.repeat(first_b - before[:-1], times)
        pairs, codes = np.unique(np.repeat(a, times) * PAIR_BASE + b[linked_b], return_inverse=True)
        n_links = np.diff(before[until_a])
        n = max(1, len(pairs))
        keys, often = np.unique(np.repeat(np.arange(len(docs)), n_links) * n + codes, return_counts=True)
        distinct = np.diff(np.searchsorted(keys, np.arange(len(docs) + 1) * n))
        steps = np.diff(keys % n, prepend=0)
        starts = (np.cumsum(distinct) - distinct)[distinct > 0]
        steps[starts] = (keys % n)[starts]
        per_text = lambda values: np.bincount(docs, values, len(texts)).astype(np.int64)
        return {"n_a": per_text(np.diff(until_a)), "n_b": per_text(np.diff(until_b)),
                "n_groups": per_text(np.diff(np.append(0, np.cumsum(last))[until_b])), "n_links": per_text(n_links),
                "groups_sha256": sums, "pairs": pairs, "times": np.bincount(codes, minlength=len(pairs)),
                "links": _pack(np.concatenate([per_text(distinct), steps, often]))}


COUNTS = ("n_a", "n_b", "n_groups", "n_links")
ALIGNED = ("block bigint, row array<bigint>, doc_id array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, "
           "n_links array<bigint>, groups_sha256 array<string>, pairs array<bigint>, times array<bigint>, links binary")
RESULT = ("row bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
          "groups_sha256 string")


def _names(ddl: str) -> list[str]:
    return [column.split()[0] for column in ddl.split(", ")]


def _align_blocks(folder: str):
    """Documents (row, doc_id, text) to one row of ALIGNED per block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block, aligner = TaskContext.get().partitionId() << 32, _Aligner(folder)
        for whole in batches:
            for batch in slices(whole, 2, size=BLOCK_BYTES):
                found = aligner.align(batch.column(2).to_pylist())
                found |= {"block": block, "row": batch.column(0).to_pylist(), "doc_id": batch.column(1).to_pylist()}
                yield pa.RecordBatch.from_arrays([
                    pa.array([found[name]], pa.binary() if name == "links" else pa.int64() if name == "block"
                             else pa.list_(pa.string() if name == "groups_sha256" else pa.int64())) for name in _names(ALIGNED)],
                    names=_names(ALIGNED))
                block += 1
    return run


def _add_up(blocks: pa.Table, counted: pa.Table) -> pa.Table:
    """A block's documents with the counts of their links; ``counted`` has the block's (code, n, best)."""
    n, best = np.zeros(len(counted), np.int64), np.zeros(len(counted), np.int64)
    code = counted["code"].to_numpy()
    n[code], best[code] = counted["n"].to_numpy(), counted["best"].to_numpy()
    out = {name: blocks[name].combine_chunks().flatten() for name in ("row", "doc_id", *COUNTS, "groups_sha256")}
    texts = len(out["row"])
    numbers = _unpack(blocks["links"][0].as_py())
    distinct = numbers[:texts]
    steps, often = np.split(numbers[texts:], 2)
    total = np.cumsum(steps)
    ends = np.cumsum(distinct)
    starts = ends - distinct
    full = distinct > 0
    codes = total - np.repeat((total[starts[full]] - steps[starts[full]]), distinct[full])
    add = lambda values: np.diff(np.append(0, np.cumsum(values * often))[np.append(0, ends)])
    return pa.table([out.get(name, None) if name in out else pa.array(add(best[codes] if name == "n_best" else n[codes]))
                     for name in _names(RESULT)], names=_names(RESULT))


def align_tokens(docs: DataFrame, tokenizers: str, key: str | None = None) -> DataFrame:
    """Every document's tokens in both vocabularies, their groups and links.

    ``tokenizers`` is the folder of the vocabulary files.  Returns row, doc_id, n_a, n_b, n_groups, n_links, n_best (links whose
    pair is the commonest of its B id), count_sum (the links' corpus-wide pair counts, added
    up) and groups_sha256, the hash of ``a1,a2|b1;a3|b2,b3``.  Null and empty texts, and those
    that a vocabulary doesn't give back byte for byte, have no tokens: zeros and an empty hash.
    Repeated rows count each time; an empty table gives an empty result.
    """
    source = numbered(docs, key, F.col("doc_id").cast("bigint"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    blocks = cut_lineage(source.mapInArrow(_align_blocks(tokenizers), ALIGNED))
    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "times")).alias("code", "at")).select(
        "block", "code", F.col("at.pairs").alias("pair"), F.col("at.times").alias("times"))
    counts = cut_lineage(listed.groupBy("pair").agg(F.sum("times").alias("n")).withColumn("b", F.col("pair") % PAIR_BASE))
    tops = counts.groupBy("b").agg(F.max("n").alias("top"))
    counts = counts.join(tops, "b").select("pair", "n", (F.col("n") == F.col("top")).cast("bigint").alias("best"))
    values = listed.join(counts, "pair").select(F.col("block").alias("of"), "code", "n", "best")
    return blocks.drop("pairs", "times").groupBy("block").cogroup(values.groupBy("of")).applyInArrow(_add_up, RESULT)


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's alignment; ``tokenizers`` defaults to TOKENIZER_DIR."""
    return align_tokens(read_documents(spark, folder), tokenizers or os.environ["TOKENIZER_DIR"]).drop("row")
