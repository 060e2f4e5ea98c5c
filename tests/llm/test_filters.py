"""Quality rules, exact duplicates and mixing against plain Python over a small corpus."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tastegrid.llm import exact_dedup, mixing, quality
from tests.llm.corpus import SCHEMA, SPACES, corpus, frame, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    return corpus()


def counts_of(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(inside), failed


def test_quality_counts(spark, rows):
    got = quality.quality_verdicts(frame(spark, rows)).collect()
    texts = defaultdict(list)
    for doc_id, text, *_ in rows:
        texts[doc_id].append(counts_of(text or ""))
    found = defaultdict(list)
    for r in got:
        found[r.doc_id].append((r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed))
        assert not (r.base_failed and r.kept)
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in texts.items()}


def test_quality_rejects_outliers_only(spark):
    usual = [(i, f"{t} number {i}", "en", "s", None, None) for i, (_, t, *_) in enumerate(corpus()[:60])]
    strange = [(1000, "# $ % & " * 60 + " ".join(f"#{i}" for i in range(300)), "en", "s", None, None),
               (1001, " ".join("q" * 40 + str(i) for i in range(200)), "en", "s", None, None)]
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(frame(spark, usual + strange)).collect()}
    assert not kept[1000] and not kept[1001]
    assert sum(kept[i] for i in range(60)) >= 59


def plain_estimates(groups: dict, start: int) -> dict:
    """Centre and covariance of each group's array after all concentration steps from one start."""
    least = np.square(quality.FLOORS)
    rank = lambda values, share: np.sort(values, axis=0)[max(0, math.ceil(share * len(values)) - 1)]
    now = {}
    for g, x in groups.items():
        spread = np.maximum(quality.FLOORS, (rank(x, 0.75) - rank(x, 0.25)) / quality.NORMAL_QUARTILES)
        now[g] = rank(x, (0.5, 0.25, 0.5, 0.75)[start]), np.diag(spread ** 2 if start else least)
    for _ in range(quality.STEPS):
        core = {}
        for g, x in groups.items():
            d = distances(x, *now[g])
            core[g] = x[d <= rank(d, quality.CORE)]
        pool = np.concatenate(list(core.values()))
        for g, x in core.items():
            n = len(x) + quality.PRIOR
            mean = (x.sum(0) + quality.PRIOR * pool.mean(0)) / n
            square = (x.T @ x + quality.PRIOR * (pool.T @ pool) / len(pool)) / n
            now[g] = mean, (square - np.outer(mean, mean)) * quality.CONSISTENCY + np.diag(least)
    return now


def distances(x, mean, cov):
    return np.einsum("ni,ij,nj->n", x - mean, np.linalg.inv(cov), x - mean)


def test_outlier_verdicts_match_plain_version(spark):
    # Made-up documents of two sources; one in nine has far more symbols, long words or repeated lines.
    rng, rows = random.Random(4), []
    for i in range(400):
        text = sentence(rng, 30, 90)
        if i % 9 == 0:
            text += rng.choice((" # $ %" * 40, " " + "q" * 900, "\nsame line" * 6))
        rows.append((i, text, "en", f"s{i % 5 // 4}", None, None))
    got = {r.doc_id: r for r in quality.quality_verdicts(frame(spark, rows)).collect()}
    groups, members = defaultdict(list), defaultdict(list)
    for i, text, _, source, *_ in rows:
        words, chars, symbols, lines, repeated, failed = counts_of(text)
        if not failed:
            n = words + 20
            members[source].append(i)
            groups[source].append((math.log((chars + 100) / n), math.log1p(symbols / n), math.sqrt(lines / n), repeated / n))
    groups = {g: np.array(x) for g, x in groups.items()}
    tried = [plain_estimates(groups, start) for start in range(4)]
    for g, x in groups.items():
        best = min((t[g] for t in tried), key=lambda e: round(np.linalg.slogdet(e[1])[1] / 2, 9))
        for i, d in zip(members[g], distances(x, *best)):
            assert got[i].distance == pytest.approx(d, rel=1e-6, abs=1e-9)
            assert got[i].kept == (d <= quality.MAX_DISTANCE)
    assert any(not r.kept and not r.base_failed for r in got.values())


def test_exact_duplicates(spark, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").translate({ord(c): None for c in SPACES})].append((-len(text or ""), doc_id is None, doc_id))
    want = Counter()
    for bare, members in groups.items():
        sha, best = hashlib.sha256(bare.encode()).hexdigest(), min(members)
        for i, m in enumerate(sorted(members)):
            want[(m[2], best[2], len(members), i == 0, sha)] += 1
    got = exact_dedup.exact_duplicates(frame(spark, rows)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got) == want


def test_chunks_follow_content():
    data = b"".join(hashlib.sha256(bytes([i % 256, i // 256])).digest() for i in range(2000))
    ends = exact_dedup.cut_points(data)
    later = {e - 5 for e in exact_dedup.cut_points(b"12345" + data)}
    assert ends[-1] == len(data) and len(set(ends) & later) >= len(ends) - 2
    assert exact_dedup.cut_points(b"\0" * 200_000)[-1] == 200_000 and exact_dedup.cut_points(b"") == []


def test_mix_meets_targets(spark, rows):
    got = mixing.mix_documents(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.probability <= 1 for r in got)
    total = sum(r.tokens for r in got)
    for dimension in mixing.DIMENSIONS:
        own, weighted = Counter(), Counter()
        for r in got:
            own[r[dimension]] += r.tokens
            weighted[r[dimension]] += r.tokens * r.weight
        lifted = {k: v ** mixing.TEMPER for k, v in own.items()}
        for k, v in lifted.items():
            assert weighted[k] == pytest.approx(v / sum(lifted.values()) * total, rel=0.02, abs=1e-6)


def test_drawn_tokens_meet_targets(spark):
    # Made-up texts: one in twenty has an address, one in fifty a table, so both have to be lifted.
    rng = random.Random(8)
    mark = lambda i: "| a | b |" if i % 50 == 0 else "me@example.org" if i % 20 == 1 else "plain"
    rows = [(i, f"{sentence(rng, 30)} {mark(i)}", ("en", "en", "de")[i % 3], f"s{i % 2}", None, None) for i in range(6000)]
    got = mixing.mix_documents(frame(spark, rows)).collect()
    assert all(r.kept == (r.copies > 0) for r in got)
    drawn = sum(r.tokens * r.copies for r in got)
    for dimension in mixing.DIMENSIONS:
        own, taken = Counter(), Counter()
        for r in got:
            own[r[dimension]] += r.tokens
            taken[r[dimension]] += r.tokens * r.copies
        lifted = {k: v ** mixing.TEMPER for k, v in own.items()}
        for k, v in lifted.items():
            assert taken[k] / drawn == pytest.approx(v / sum(lifted.values()), rel=0.1)


def test_mix_meets_stated_shares(spark, caplog):
    rng = random.Random(9)
    rows = [(i, sentence(rng, 30), ("en", "en", "de")[i % 3], f"s{i % 4}", None, None) for i in range(3000)]
    shares = {"source": {"s0": 5, "s1": 3, "s2": 2}, "lang": {"en": 0.4, "de": 0.6}}
    got = mixing.mix_documents(frame(spark, rows), shares=shares).collect()
    drawn = sum(r.tokens * r.copies for r in got)
    for dimension, wanted in shares.items():
        taken = Counter()
        for r in got:
            taken[r[dimension]] += r.tokens * r.copies
        for value, share in wanted.items():
            assert taken[value] / drawn == pytest.approx(share / sum(wanted.values()), rel=0.1)
    assert not any(r.kept for r in got if r.source == "s3") and not caplog.records
    cells = spark.createDataFrame([("s0", "en", "prose", 10.0)], "source string, lang string, topic string, tokens double")
    targets = {"lang": mixing.stated_totals(cells, "lang", {"en": 1, "fr": 1})}
    assert mixing.unmet_targets(mixing.rake(cells, targets, rounds=2), targets) == [("lang", "fr", 5.0, 0.0)]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert quality.quality_verdicts(none).count() == 0
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert mixing.mix_documents(none).count() == 0
