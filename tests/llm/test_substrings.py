"""Repeated strings against a comparison of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from tastegrid.llm import substrings
from tests.llm.corpus import SCHEMA, corpus, frame, sentence


def brute_force(rows: list[tuple]) -> Counter:
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[p:p + 200] for t in texts for p in range(len(t) - 199))
    out = Counter()
    for r, t in zip(rows, texts):
        cut = bytearray(len(t))
        for p in range(len(t) - 199):
            if seen[t[p:p + 200]] > 1:
                cut[p:p + 200] = b"\1" * 200
        kept = bytes(b for b, c in zip(t, cut) if not c)
        spans = sum(c and not (i and cut[i - 1]) for i, c in enumerate(cut))
        out[(r[0], len(t), sum(cut), spans, hashlib.sha256(kept).hexdigest())] += 1
    return out


def test_remove_repeats(spark):
    rng = random.Random(8)
    rows = corpus()
    passages = [sentence(rng, n, 3000) for n in (30, 36, 37, 38, 39, 60, 200)]
    texts = [" ".join((sentence(rng, 30), rng.choice(passages), sentence(rng, rng.randrange(40)), rng.choice(passages))) for _ in range(60)]
    for _ in range(60):  # copies of parts, cut anywhere, with edits
        t = rng.choice(texts)
        a, n = rng.randrange(len(t)), rng.randrange(150, 900)
        texts.append(sentence(rng, 5) + t[a:a + n] + "é" + rng.choice(texts)[-260:])
    texts += ["x" * 199, "x" * 200, "ab" * 300, "abc" * 70, "ü" * 100, passages[-1][:200], passages[-1][1:201]]
    rows += [(2000 + i, t, None, None, None, None) for i, t in enumerate(texts)]
    got = substrings.remove_repeats(frame(spark, rows), with_text=True).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == brute_force(rows)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 and len(r.kept) == r.n_bytes - r.n_removed for r in got)


def test_nothing_to_remove(spark):
    assert substrings.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    got = substrings.remove_repeats(frame(spark, [(1, None, None, None, None, None), (2, "short", None, None, None, None)])).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans) for r in got) == [(1, 0, 0, 0), (2, 5, 0, 0)]
