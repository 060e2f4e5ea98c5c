"""WARC archives: writing pages with revisit records, and reading archives back by verified record chains.

A payload may hold text that looks like the start of a record.  Readers therefore
treat each ``WARC/1.1`` line as a candidate only.  Tasks emit, for every candidate,
the offset at which its stated length says the next record starts; the records are
those that the chain from the start of the file reaches.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastegrid.llm.texts import as_bytes
from tastegrid.operators.common import cut_lineage
from tastegrid.session import checkpoint_dir
from tastegrid.sources.tables import read_table

MAGIC = "WARC/1.1\r\n"
RECORD_END = "\r\n\r\n"
#: Equal payloads of at least this many bytes are stored once.
MIN_SHARED = 100


def write_pages(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to uncompressed archives under ``path``.

    The payload is the html in UTF-8; null is empty.  Of equal payloads of at least
    ``MIN_SHARED`` bytes, the row with the smallest page_id becomes a response and
    the others revisit it without a body.  Rows that repeat that page_id are
    responses too.  Null ids come last.  ``captured`` is the records' WARC-Date.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20").alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256)).withColumn("size", F.octet_length("html").cast("bigint"))
    shared = cut_lineage(rows.where(F.col("size") >= MIN_SHARED).groupBy("digest", "size").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL").drop("n"))
    rows = rows.join(shared, ["digest", "size"], "left").withColumn(
        "first", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))
    revisit = F.col("first").isNotNull()
    named = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    body = F.when(revisit, "").otherwise(F.col("html"))
    record = F.concat(
        F.lit(MAGIC),
        named("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        named("WARC-Record-ID", page(F.col("page_id"))),
        named("WARC-Date", F.lit(captured)),
        named("WARC-Target-URI", F.col("url")),
        named("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, named("WARC-Refers-To", page(F.col("first")))).otherwise(""),
        named("Content-Type", F.lit("text/html")),
        named("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"), body)
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


PIECE = ("place bigint, start bigint, bytes bigint, next bigint, run bigint, size bigint, whole boolean, "
         "sha256 string, kind string, page string, refers string")
HEADER = re.compile(rb"(?:[!-9;-~]+:[^\r\n]*\r\n)+\r\n")
FIELD = re.compile(rb"([!-9;-~]+):[ \t]*([^\r\n]*)\r\n")


def _read_header(piece: bytes) -> tuple[int, dict[bytes, bytes]] | None:
    """Length and fields (names in lower case) of the header that ``piece`` starts with, if it is one."""
    head = HEADER.match(piece)
    fields = {k.lower(): v for k, v in FIELD.findall(head.group())} if head else {}
    return (head.end(), fields) if fields.get(b"content-length", b"").isdigit() else None


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per piece between two record lines, in file order, with offsets from the block's first piece.

    ``next`` is where the stated length puts the next record line.  ``run`` numbers
    stretches in which each piece's ``next`` is the piece that follows.
    """
    names = [field.split()[0] for field in PIECE.split(", ")]
    block, place, start, run, expected = None, 0, 0, 0, -1
    for batch in batches:
        out = {name: [] for name in names}
        for piece, *at in zip(as_bytes(batch.column(0)), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            if at != block:
                block, place, start, run, expected = at, 0, 0, 0, -1
            run += place > 0 and expected != start
            head = _read_header(piece)
            size = following = sha = None
            whole, fields = False, {}
            if head:
                length, fields = head
                size = int(fields[b"content-length"])
                following = start + len(MAGIC) + length + size + len(RECORD_END)
                whole = length + size <= len(piece)
                sha = hashlib.sha256(piece[length:length + size]).hexdigest() if whole else None
            get = lambda name: fields.get(name, b"").decode("utf-8", "replace")
            if get(b"warc-type") == "revisit":
                sha = get(b"warc-payload-digest").removeprefix("sha256:")
            values = (place, start, len(piece), following, run, size, whole, sha, get(b"warc-type"),
                      get(b"warc-record-id"), get(b"warc-refers-to"))
            for name, value in zip(names, values):
                out[name].append(value)
            expected = following
            place, start = place + 1, start + len(piece) + len(MAGIC)
        yield pa.RecordBatch.from_arrays(
            [batch.column(1).cast(pa.string()), batch.column(2),
             *(pa.array(out[n], pa.bool_() if n == "whole" else pa.string() if n in ("sha256", "kind", "page", "refers") else pa.int64())
               for n in names)], names=["file", "block", *names])


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", MAGIC).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block, place = None, 0
    for batch in batches:
        places = []
        for at in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            block, place = (at, 0) if at != block else (block, place + 1)
            places.append(place)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())], names=["value", "file", "block", "place"])


def _reached_runs(pieces: DataFrame) -> DataFrame:
    """(file, block, run, entry): the runs that the chain from offset 0 enters, and where.

    Pointer jumping: each round every run's pointer skips as far as all rounds before
    it together, so the rounds grow with the logarithm of the number of runs in a file.
    """
    ends = pieces.groupBy("file", "block", "run").agg(F.max(F.struct("at", "next")).alias("end"))
    target = pieces.where("header").select("file", F.col("at").alias("entry"), F.col("block").alias("to_block"), F.col("run").alias("to_run"))
    ends = ends.select("file", "block", "run", F.col("end.next").alias("entry"))
    jumps = cut_lineage(ends.join(target, ["file", "entry"]).select("file", "block", "run", "to_block", "to_run", "entry"))
    reached = cut_lineage(target.where("entry = 0").select("file", F.col("to_block").alias("block"), F.col("to_run").alias("run"), "entry"))
    n = reached.count()
    while True:
        ahead = reached.drop("entry").join(jumps, ["file", "block", "run"]).select(
            "file", F.col("to_block").alias("block"), F.col("to_run").alias("run"), "entry")
        reached = cut_lineage(reached.union(ahead).distinct())
        if (m := reached.count()) == n:
            return reached
        n = m
        far = jumps.select("file", F.col("block").alias("to_block"), F.col("run").alias("to_run"),
                           F.col("to_block").alias("b"), F.col("to_run").alias("r"), F.col("entry").alias("e"))
        jumps = cut_lineage(jumps.join(far, ["file", "to_block", "to_run"]).select(
            "file", "block", "run", F.col("b").alias("to_block"), F.col("r").alias("to_run"), F.col("e").alias("entry")))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed archives under ``path``: file, at (byte offset), kind, page, refers, size, sha256.

    ``size`` is that of the stored payload, ``sha256`` that of the payload or, for a
    revisit, the digest it states.  Record lines inside
    payloads start no record.  Files are read in Spark's blocks, however large they are.
    """
    lean = cut_lineage(_pieces(spark, path).mapInArrow(_candidates, f"file string, block bigint, {PIECE}"))
    blocks = lean.groupBy("file", "block").agg(F.sum(F.col("bytes") + len(MAGIC)).alias("total"))
    before = F.sum("total").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    base = cut_lineage(blocks.select("file", "block", (F.coalesce(before, F.lit(0)) - len(MAGIC)).alias("base")))
    # A record's offset is that of its line, which stands before the piece.
    pieces = lean.join(base, ["file", "block"]).withColumn("at", F.col("base") + F.col("start")).withColumn(
        "next", F.col("base") + F.col("next")).withColumn("header", F.col("size").isNotNull())
    records = pieces.join(_reached_runs(pieces), ["file", "block", "run"]).where("at >= entry AND header")
    records = cut_lineage(records.select("file", "at", "next", "kind", "page", "refers", "size", "whole", "sha256"))
    broken = records.where("NOT whole").select("file", F.col("at").alias("owner"), "next", "size")
    # Payloads with a record line inside lie in several pieces; only those are read again and joined up.
    parts = cut_lineage(pieces.select("file", "block", "place", "at").join(broken, "file").where(
        "at >= owner AND at < next").select("file", "block", "place", "at", "owner", "size"))
    texts = _pieces(spark, path).mapInArrow(_texts, "value string, file string, block bigint, place bigint")
    joined = texts.join(parts, ["file", "block", "place"]).groupBy("file", F.col("owner").alias("at"), "size").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]), MAGIC).alias("text"))
    body = F.expr("substring(encode(text, 'UTF-8'), octet_length(substring_index(text, '\r\n\r\n', 1)) + 5, CAST(size AS INT))")
    healed = joined.select("file", "at", F.sha2(body, 256).alias("healed"))
    return records.join(healed, ["file", "at"], "left").select(
        "file", "at", "kind", "page", "refers", "size", F.coalesce("sha256", "healed").alias("sha256"))


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives under ``path``, read them back, and return each page's record.

    Returns page_id, payload_bytes and payload_digest (of the full payload, which a
    revisit takes from the response it names), record_type and refers_to.  An empty
    table gives an empty result.
    """
    write_pages(pages, path)
    number = lambda c: F.expr(f"try_cast(regexp_extract({c}, '^<urn:page:(.*)>$', 1) AS BIGINT)")
    records = cut_lineage(read_records(pages.sparkSession, path).select(
        number("page").alias("page_id"), "size", "sha256", F.col("kind").alias("record_type"), number("refers").alias("refers_to")))
    revisits = records.where("record_type = 'revisit'").drop("size")
    named = records.where(f"record_type = 'response' AND size >= {MIN_SHARED}").select(
        F.col("page_id").alias("refers_to"), "sha256", "size").distinct()
    resolved = revisits.join(named, ["refers_to", "sha256"], "left").select(
        "page_id", F.col("size").alias("payload_bytes"), F.col("sha256").alias("payload_digest"), "record_type", "refers_to")
    return records.where("record_type = 'response'").select(
        "page_id", F.col("size").alias("payload_bytes"), F.col("sha256").alias("payload_digest"), "record_type", "refers_to").union(resolved)


def archived_pages(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Archive the ``pages`` table; without ``path``, to a new folder under the shared checkpoint folder."""
    path = path or f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    return archive_pages(read_table(spark, folder, "pages"), path)
