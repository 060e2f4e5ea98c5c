"""Exact duplicates by content-defined chunk recipes.

Each text, without white space, is cut where its own content says so.  Distinct
chunks get identifiers that are checked against the chunk's SHA-256, and texts are
compared by their ordered lists of identifiers.  The texts themselves are read
once where they lie and never shuffled, however long they are.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastegrid.llm.texts import as_bytes, numbered, read_documents, with_text_columns
from tastegrid.operators.common import cut_lineage

#: A chunk ends after eight bytes whose mixed value starts with this many zero bits (2 KB on average).
CUT_BITS = 11
#: Texts without such a place are cut after this many bytes.
MAX_CHUNK = 1 << 16


def cut_points(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``; a function of the content alone."""
    n, cuts = len(data), []
    if n >= 8:
        words = np.ndarray((n - 7,), "<u8", data, strides=(1,))
        cuts = (np.flatnonzero((words * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - CUT_BITS) == 0) + 8).tolist()
    ends, last = [], 0
    for cut in [*cuts, n]:
        ends += range(last + MAX_CHUNK, cut, MAX_CHUNK)
        if cut > last:
            ends.append(cut)
            last = cut
    return ends


def _recipe_maker():
    def recipes(texts):
        shas, prints, digests = [], [], []
        for raw in as_bytes(texts):
            data = raw.translate(None, b" \t\n\r\x0b\x0c")
            shas.append(hashlib.sha256(data).hexdigest())
            ends = cut_points(data)
            found = [hashlib.sha256(data[a:b]).digest() for a, b in zip([0, *ends], ends)]
            digests.append(found)
            prints.append([int.from_bytes(d[:8], "little", signed=True) for d in found])
        return {"text_sha256": shas, "prints": prints, "digests": digests}
    return recipes


def exact_duplicates(docs: DataFrame, key: str | None = None) -> DataFrame:
    """One row per document with the row that stays for its text.

    Texts are equal when identical without white space (null counts as empty).  Of
    equal texts the one with the most code points stays, then the smallest doc_id
    (null last), then the first row.  Returns row, doc_id, keep_id, group_size,
    kept and text_sha256; repeated rows are copies of each other like any others.
    An empty table gives an empty result.
    """
    base = numbered(docs, key, "doc_id", "text")
    prints = cut_lineage(with_text_columns(
        base, ["row", "doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("points")],
        "text_sha256 string, prints array<bigint>, digests array<binary>", _recipe_maker))
    chunks = prints.select("row", F.posexplode(F.arrays_zip("prints", "digests")).alias("place", "chunk")).select(
        "row", "place", "chunk.prints", "chunk.digests")
    # The dictionary: a print names one chunk; should two chunks share a print, their number tells them apart.
    # Written out, like the groups below, so that joins may split the rows of a chunk or text that many share.
    dictionary = cut_lineage(chunks.select("prints", "digests").distinct().withColumn(
        "number", F.row_number().over(Window.partitionBy("prints").orderBy("digests"))))
    lists = chunks.join(dictionary, ["prints", "digests"]).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("place", "prints", "number"))).alias("recipe"))
    listed = cut_lineage(prints.select("row", "doc_id", "points", "text_sha256").join(lists, "row", "left").select(
        "row", "doc_id", "points", "text_sha256", F.coalesce("recipe", F.array().cast(lists.schema["recipe"].dataType)).alias("recipe")))
    stays = cut_lineage(listed.groupBy("recipe").agg(
        F.count("*").alias("group_size"),
        F.max(F.struct("points", (-F.col("doc_id")).alias("order"), (-F.col("row")).alias("first"))).alias("best")))
    return listed.join(stays, "recipe").select(
        "row", "doc_id", (-F.col("best.order")).alias("keep_id"), "group_size",
        (F.col("row") == -F.col("best.first")).alias("kept"), "text_sha256")


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for its text."""
    return exact_duplicates(read_documents(spark, folder)).drop("row")
