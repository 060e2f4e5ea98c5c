"""Near duplicates against a comparison of all pairs of full sets."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from tastegrid.llm import graphs, near_dedup
from tests.llm.corpus import SCHEMA, corpus, frame, sentence


def shingles(text: str | None) -> frozenset:
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = (text or "").translate(table).encode().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(min(1, len(words)), len(words) - 4)))


def edited(rng: random.Random, text: str, times: int) -> str:
    words = text.split(" ")
    for _ in range(times):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10 ** 6)}"
    return " ".join(words)


def brute_force(rows: list[tuple]) -> tuple[list[tuple], int]:
    """The expected rows and the number of groups."""
    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, r in enumerate(rows):
        if r[0] is not None:
            least[find(i)] = min(r[0], least.get(find(i), r[0]))
    return [(r[0], len(s), least.get(find(i)), r[0] == least.get(find(i))) for i, (r, s) in enumerate(zip(rows, sets))], sum(
        find(i) == i for i in range(len(rows)))


def test_near_duplicates(spark):
    rng = random.Random(5)
    rows = corpus()
    seed = sentence(rng, 150)
    texts = [edited(rng, seed, k) for k in range(9) for _ in range(8)]  # about the least similarity, linked by way of others
    for _ in range(12):
        texts.append(edited(rng, texts[-1], 2))  # a chain
    texts += [sentence(rng, 60) + " " + seed for _ in range(10)]  # a passage that does not suffice
    texts += ["A b C d", "a B c D", "a b c d e", "one", "One"]
    rows += [(1000 + i, t, "en", "s", None, None) for i, t in enumerate(texts)]
    got = near_dedup.near_duplicates(frame(spark, rows)).collect()
    want, groups = brute_force(rows)
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == Counter(want)
    assert sum(r.first for r in got) == groups


def test_sketch_tells_similar_sets(spark):
    rng = np.random.default_rng(2)
    rows = []
    for n in (3, 40, 150, 900, 5000, 30_000):
        for similar in (True, False):
            for _ in range(40):
                j = 0.7501 if similar else 0.55
                same = int(np.ceil(n * j)) if similar else int(n * j)
                ids = rng.integers(0, 1 << 64, n + 1, np.uint64)
                own = (n - same) // 2
                a, b = np.sort(ids[:same + own]), np.sort(np.r_[ids[:same], ids[same + own:n]])
                rows.append((n, similar, len(a), len(b), near_dedup.odd_sketch(a).tolist(), near_dedup.odd_sketch(b).tolist()))
    from pyspark.sql import functions as F
    df = spark.createDataFrame(rows, "n int, similar boolean, n_a bigint, n_b bigint, sketch_a array<bigint>, sketch_b array<bigint>")
    passed = df.groupBy("n", "similar").agg(F.avg(near_dedup.may_link(*(F.col(c) for c in ("n_a", "n_b", "sketch_a", "sketch_b"))).cast("int")).alias("p")).collect()
    for r in passed:
        assert r.p == 1 if r.similar else r.p < 0.1 or r.n < 100, r


def test_components(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (300, 200), (200, 300)]
    got = {r.node: r.component for r in graphs.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}, 200: 200, 300: 200}


def test_no_rows_no_words(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = [(1, None, None, None, None, None), (2, " ", None, None, None, None), (None, "", None, None, None, None)]
    got = near_dedup.near_duplicates(frame(spark, blank)).collect()
    assert all(r.kept and r.first and r.component_id == r.doc_id and r.n_shingles == 0 for r in got) and len(got) == 3


def test_boilerplate_is_no_candidate(spark, monkeypatch):
    """Crowded bands: the same groups as brute force, and no pair of texts that share their boilerplate only."""
    monkeypatch.setattr(near_dedup, "CROWD", 4)
    rng = random.Random(8)
    boilerplate = sentence(rng, 150, 10 ** 6)
    texts = [f"{boilerplate} {sentence(rng, n, 10 ** 6)}" for n in (35, 45, 60) for _ in range(40)]
    texts += [edited(rng, t, k) for t in texts[::6] for k in (1, 4, 9)]
    rows = [(i, t, "en", "s", None, None) for i, t in enumerate(texts)]
    confirmed = []
    links = near_dedup._links
    monkeypatch.setattr(near_dedup, "_links", lambda pairs, members: confirmed.append(pairs.count()) or links(pairs, members))
    got = near_dedup.near_duplicates(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == Counter(brute_force(rows)[0])
    assert sum(confirmed) < 3 * len(rows)


def test_similar_sets_share_a_leading_rare_shingle():
    rng = np.random.default_rng(4)
    for n in (1, 2, 3, 7, 40, 333):
        for _ in range(50):
            pool = rng.integers(0, 1 << 64, 2 * n, np.uint64)
            a = np.unique(pool[:n])
            b = np.unique(np.r_[a[rng.integers(0, n // 7 + 1):], pool[n:n + rng.integers(0, n // 7 + 1)]])
            both = len(np.intersect1d(a, b))
            counts = rng.integers(0, 9, near_dedup.BUCKETS)
            if 100 * both >= 75 * (len(a) + len(b) - both):
                small, large = sorted((a, b), key=len)
                found, leading = near_dedup.rarest(small, counts)
                assert set(found[:leading]) & set(near_dedup.rarest(large, counts)[0])
