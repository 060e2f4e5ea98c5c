"""Packing against the vocabulary's own tokeniser, and archives as an exact round trip."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np

from tastegrid.llm import packing, warc
from tests.llm.corpus import SCHEMA, corpus, frame


def test_pack_documents(spark):
    from tokenizers import Tokenizer

    rows = corpus()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = packing.pack_documents(frame(spark, rows), os.environ["TOKENIZER_DIR"]).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        found[r.row, r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    want = []
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        first = len(ids) % 2048 or 2048
        starts = [0, *range(first, len(ids), 2048)]
        want.append((doc_id, [(i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]))
    order = lambda x: (x[0] is None, x[0] or 0, x[1])
    assert sorted(((k[1], sorted(v)) for k, v in found.items()), key=order) == sorted(want, key=order)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(r.length for r in got)
    assert len(sequences) <= total / 2048 * 1.03 + 1


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(1)
    counts = np.bincount(np.minimum(2048, rng.lognormal(5.8, 1, 50_000).astype(int) + 1), minlength=2049)
    plan = packing.plan_sequences(counts)
    used = np.zeros(2049, np.int64)
    for pattern, n in plan:
        assert sum(pattern) <= 2048
        np.add.at(used, list(pattern), n)
    assert (used == counts).all()
    assert sum(n for _, n in plan) <= np.ceil((counts * np.arange(2049)).sum() / 2048) * 1.001 + 1


def test_archive_round_trip(spark, scratch_dir):
    # Made-up pages; some hold text that looks like an archive's record.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    long = "<p>körper</p>" * 30
    pages = [(1, "http://a/1", long), (2, "http://a/2 x", long), (3, None, None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"),
             (7, "u", fake), (8, "u", fake * 40), (9, "u", fake * 40), (10, "u", "WARC/1.1\r\n"), (11, "u", "x" * 300_000),
             (12, "u", "a\r\n\r\nb\r\rc\n" + fake), (None, "u", long), (14, "u", long + "\r\n\r\n"), (14, "u", "twice")]
    pages += [(i, "u", f"{fake}{'<b>' * i}{i}") for i in range(100, 400)]
    frame_ = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, size string").repartition(2)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")  # records cross the blocks' borders
    try:
        got = warc.archive_pages(frame_, os.path.join(scratch_dir, "archive")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    first = {}
    for page_id, _, html in sorted(pages, key=lambda p: (p[0] is None, p[0] or 0)):
        first.setdefault(html or "", page_id)
    want = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        refers = first[html or ""] if len(data) >= 100 and first[html or ""] != page_id else None
        want.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if refers else "response", refers))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_empty_tables(spark, scratch_dir):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), os.environ["TOKENIZER_DIR"]).count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert warc.archive_pages(pages, os.path.join(scratch_dir, "archive")).count() == 0
