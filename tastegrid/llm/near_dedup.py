"""Near duplicates by banded MinHash, odd sketches and full shingle sets.

Documents with the same shingle set are one node.  Nodes that share a band of
MinHash samples are candidates.  An odd sketch, the parity bitmap of a node's samples,
tells from one XOR whether two sets can be similar enough; what passes is
confirmed on the full sets.

A band may be shared by a large part of the corpus, so its members are not paired
with each other.  They are first compared with the least member only.  Once the
links found that way have formed components, only members of different components
still have something to tell, and those are compared inside the join itself.

Documents that share boilerplate but little else fill such bands without ever being linked.
Members of crowded bands are therefore paired by their rarest shingles instead: two
sets that are similar enough always share one of them, and boilerplate is never among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.graphs import components
from tastegrid.llm.texts import ROW_KEY, as_bytes, numbered, read_documents, slices, with_row_key, with_text_columns
from tastegrid.operators.common import cut_lineage

WORDS = 5
#: Least similarity of a link, in percent.
PERCENT = 75
#: A pair at the least similarity shares none of the bands once in four million cases: (1 - 0.75 ** 4) ** 40.
BANDS, PER_BAND = 40, 4
#: The sketch folds a set's so many smallest hashes into a bitmap of so many bits.
SAMPLES, BITS = 4096, 2048
#: Bands with more nodes than this are crowded.
CROWD = 64
#: Shingles of crowded bands are counted in so many buckets; a bucket's count tells how rare its shingles are.
BUCKETS = 1 << 20

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
FACTORS = np.random.default_rng(20_240).integers(0, 1 << 31, BANDS * PER_BAND, np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_set(text: bytes, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct ``words``-word shingles; of the whole sequence if there are fewer words."""
    split = text.translate(LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split))
    n = max(min(1, len(hashes)), len(hashes) - words + 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(words, len(hashes))):
        out = (out ^ hashes[i:i + n]) * GOLDEN
        out ^= out >> np.uint64(29)
    return np.unique(out)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of MinHash samples."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 512):
        np.minimum(least, (short[i:i + 512, None] * FACTORS).min(0), out=least)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in least.reshape(BANDS, PER_BAND).T:
        keys = (keys ^ column) * GOLDEN
        keys ^= keys >> np.uint64(31)
    return keys


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity bitmap of the smallest hashes."""
    places = (shingles[:SAMPLES] * GOLDEN >> np.uint64(64 - BITS.bit_length() + 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=BITS).astype(np.uint8) & 1).view(np.int64)


def _describe():
    def describe(texts):
        sizes, prints, keys, sketches = [], [], [], []
        for text in as_bytes(texts):
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            prints.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            keys.append(band_keys(shingles).view(np.int64) if len(shingles) else None)
            sketches.append(odd_sketch(shingles) if len(shingles) else None)
        return {"n_shingles": sizes, "print": prints, "bands": keys, "sketch": sketches}
    return describe


def may_link(n_a: Column, n_b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """Whether sizes and sketches leave room for the least similarity.

    Sets that fit into the sketch differ in at most a known number of hashes at that
    similarity, and no more bits than that can be odd.  For larger sets and crowded bitmaps, five standard
    deviations are allowed for.
    """
    j = PERCENT / 100
    common = (n_a + n_b) * j / (1 + j)
    share = F.least(F.lit(1.0), SAMPLES / F.greatest(n_a, n_b))
    differ = F.least(n_a, F.lit(SAMPLES)) + F.least(n_b, F.lit(SAMPLES)) - 2 * common * share + F.when(
        share < 1, 10 * F.sqrt(F.lit(SAMPLES / 4))).otherwise(1e-6)
    left = F.exp(-4 * differ / BITS)
    crowded = BITS / 2 * (1 - F.sqrt(left)) + 5 * F.sqrt(BITS / 4 * (1 - left) - differ * left + 1)
    odd = sum((F.bit_count(sketch_a[i].bitwiseXOR(sketch_b[i])) for i in range(1, BITS // 64)), F.bit_count(sketch_a[0].bitwiseXOR(sketch_b[0])))
    return (100 * F.least(n_a, n_b) >= PERCENT * F.greatest(n_a, n_b)) & (odd <= F.least(differ, crowded))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (a, b, text_a, text_b), the pairs whose full sets are similar enough."""
    last, left = None, None
    for whole in batches:
        for batch in slices(whole, 2, 3):
            keep = []
            for x, y in zip(as_bytes(batch.column(2)), as_bytes(batch.column(3))):
                if x != last:
                    last, left = x, shingle_set(x)
                right = shingle_set(y)
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= PERCENT * (len(left) + len(right) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles * GOLDEN >> np.uint64(65 - BUCKETS.bit_length())).astype(np.int64)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of the texts' shingles fall into each bucket in use."""
    counts = np.zeros(BUCKETS, np.int64)
    for whole in batches:
        for batch in slices(whole, 0):
            for text in as_bytes(batch.column(0)):
                np.add.at(counts, _buckets(shingle_set(text)), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])


def rarest(shingles: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int]:
    """The set's rarest shingles, and how many of them suffice to meet larger sets.

    All sets order shingles alike, by their bucket's count.  Of two sets with the least similarity,
    the first common shingle is then among the result of the larger set and among the
    first so many of the smaller one: whatever follows it must hold the rest of their intersection.
    """
    n = len(shingles)
    any_size, larger = n + 1 + -PERCENT * n // 100, n + 1 + -2 * PERCENT * n // (100 + PERCENT)
    return shingles[np.lexsort((shingles, counts[_buckets(shingles)]))[:any_size]], larger


def rarest_shingles(texts: DataFrame) -> DataFrame:
    """(row, band, leads) for the rarest shingles of ``texts`` (row, text); ``leads`` marks those that suffice to meet larger sets."""
    counts = np.zeros(BUCKETS, np.int64)
    rows = texts.select("text").mapInArrow(_count_buckets, "bucket bigint, n bigint").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()  # at most BUCKETS rows
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()

    def make():
        def compute(column):
            found = [rarest(shingle_set(text), counts) for text in as_bytes(column)]
            return {"rare": [shingles.view(np.int64) for shingles, _ in found], "larger": [larger for _, larger in found]}
        return compute
    return with_text_columns(texts, ["row"], "rare array<bigint>, larger int", make).select(
        "row", "larger", F.posexplode("rare").alias("place", "band")).select("row", "band", (F.col("place") < F.col("larger")).alias("leads"))


def _links(pairs: DataFrame, members: DataFrame) -> DataFrame:
    side = lambda s: members.select(F.col("row").alias(s), F.col("text").alias(f"text_{s}"))
    return cut_lineage(pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(
        _confirm, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, key: str | None = None) -> DataFrame:
    """One row per document with its group of near duplicates.

    Words are lower-cased (A-Z) runs without white space; a document's set holds its
    distinct five-word shingles, or its whole sequence if it has fewer words.  Documents
    are linked if 100 * intersection >= 75 * union.  Returns row, doc_id, n_shingles,
    component_id (the smallest doc_id that links reach), kept (doc_id = component_id) and
    first (true for exactly one row of each group, also where ids are null or repeated).  Null and blank texts are
    linked with nothing.  An empty table gives an empty result.  ``key`` names a column
    that numbers the rows, the same each time ``docs`` is computed.
    """
    base = numbered(docs if key else with_row_key(docs), key or ROW_KEY, "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    described = cut_lineage(with_text_columns(
        base, ["row", "doc_id"], "n_shingles bigint, print binary, bands array<bigint>, sketch array<bigint>", _describe))
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    nodes = cut_lineage(described.where("n_shingles > 0").groupBy("print").agg(F.min("row").alias("row"), F.min(order).alias("best")))

    # Bands with more than one node, each with its least node.
    bands = described.join(nodes.select("row"), "row").select("row", F.explode("bands").alias("band"))
    centres = cut_lineage(bands.groupBy("band").agg(F.min("row").alias("centre"), F.count("*").alias("n")).where("n > 1").drop("n"))
    shared = cut_lineage(bands.join(centres, "band"))
    members = shared.select("row").distinct()
    members = cut_lineage(described.select("row", "n_shingles", "sketch").join(members, "row").join(base.select("row", "text"), "row"))
    side = lambda s: members.select(F.col("row").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("sketch").alias(f"sketch_{s}"))
    similar = may_link(*(F.col(c) for c in ("n_a", "n_b", "sketch_a", "sketch_b")))

    pairs = shared.where("row <> centre").select(F.col("centre").alias("a"), F.col("row").alias("b")).distinct()
    links = _links(pairs.join(side("b"), "b").join(side("a"), "a").where(similar).select("a", "b"), members)

    # What the least members did not settle: bands whose nodes still lie in different components.
    found = cut_lineage(components(links))
    part = F.coalesce("component", "row").alias("part")
    placed = lambda keys: keys.join(found, keys["row"] == found["node"], "left").select("band", "row", "leads", part)
    several = lambda keys: cut_lineage(keys.groupBy("band").agg(F.min("part").alias("main"), F.max("part").alias("other"), F.count("*").alias("n")).where(
        "main < other").drop("other"))
    banded = cut_lineage(placed(shared.withColumn("leads", F.lit(True))))
    mixed = several(banded)
    crowd = cut_lineage(banded.join(mixed.where(F.col("n") > CROWD), "band").select("row").distinct())
    keyed = banded.join(mixed.where(F.col("n") <= CROWD), "band")
    if not crowd.isEmpty():
        rare = cut_lineage(placed(rarest_shingles(members.join(crowd, "row").select("row", "text"))))
        keyed = keyed.union(rare.join(several(rare), "band"))
    open_ = cut_lineage(keyed.join(members.drop("text"), "row"))

    # Each pair once, led by the smaller set; members of the main component meet only those outside it.
    end = lambda s: open_.select(F.col("band").alias(f"band_{s}"), "leads" if s == "a" else F.lit(True).alias("any"), F.col("row").alias(s),
                                 F.col("part").alias(f"part_{s}"), (F.col("part") == F.col("main")).alias(f"main_{s}"),
                                 F.col("n_shingles").alias(f"n_{s}"), F.col("sketch").alias(f"sketch_{s}"))
    left, right = end("a").where("leads"), end("b")
    fits = (F.col("band_a") == F.col("band_b")) & F.expr("part_a <> part_b AND (n_a < n_b OR n_a = n_b AND a < b)") & similar
    across = left.where("NOT main_a").join(right, fits).select("a", "b").union(
        left.where("main_a").join(right.where("NOT main_b"), fits).select("a", "b"))
    more = _links(across.select("a", "b").distinct(), members)
    parts = found.select(F.col("node").alias("a"), F.col("component").alias("b"))
    found = cut_lineage(components(parts.union(more)))

    nodes = nodes.join(found, nodes["row"] == found["node"], "left").select("print", "best", F.coalesce("component", "row").alias("part"))
    nodes = cut_lineage(nodes)
    best = cut_lineage(nodes.groupBy("part").agg(F.min("best").alias("least")))
    groups = cut_lineage(nodes.join(best, "part").select("print", "least"))
    least = lambda field: F.when(F.col("n_shingles") > 0, F.col(f"least.{field}")).otherwise(F.col(field))
    return described.select("row", "doc_id", "n_shingles", "print").join(groups, "print", "left").select(
        "row", "doc_id", "n_shingles", least("doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(least("doc_id")).alias("kept"), (F.col("row") == least("row")).alias("first"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(read_documents(spark, folder)).drop("row", "first")
