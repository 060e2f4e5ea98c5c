"""Text scores against plain Python, and language identification by held-out accuracy."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tastegrid.llm import language, scoring
from tests.llm.corpus import SCHEMA, corpus, frame

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def remainder(doc_id, n: int) -> int:
    return 0 if doc_id is None else zlib.crc32(str(doc_id).encode()) % n


def plain_score(text: str, weights: dict[str, float], end: float) -> float:
    """log10 probability of a text, word by word and character by character."""
    total = end
    for word in text.translate(LOWER).encode().split():
        word, sums = "▁" + word.decode(), [0.0]
        for e in range(1, len(word) + 1):
            found = [sums[s] + weights[word[s:e]] for s in range(max(0, e - 20), e) if word[s:e] in weights]
            if word[e - 1] not in weights:
                found.append(sums[e - 1] + sum(weights[f"<0x{b:02X}>"] for b in word[e - 1].encode()))
            sums.append(max(found) + math.log(sum(math.exp(x - max(found)) for x in found)))
        total += sums[-1]
    return total / math.log(10)


def test_scores(spark, monkeypatch):
    rows, trained, train = corpus(), [], scoring.train_pieces
    monkeypatch.setattr(scoring, "train_pieces", lambda *given: trained.append(train(*given)) or trained[-1])
    words = [(r[1] or "").translate(LOWER).encode().split() for r in rows]
    counts = Counter(w for r, ws in zip(rows, words) if remainder(r[0], 7) != 2 for w in [*ws, None])
    total = sum(counts.values())
    want = Counter()
    for r, ws in zip(rows, words):
        tokens = [*ws, None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        want[(r[0], remainder(r[0], 7) == 2, len(tokens), sum(counts[w] > 0 for w in tokens), total, round(base, 4))] += 1
    got = scoring.score_texts(frame(spark, rows), os.environ["TOKENIZER_DIR"]).collect()
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert max(map(len, trained[0][0])) <= 20
    assert sorted(r.score for r in got) == pytest.approx(sorted(plain_score(r[1] or "", *trained[0]) for r in rows))
    assert scoring.score_texts(spark.createDataFrame([], SCHEMA), os.environ["TOKENIZER_DIR"]).count() == 0


WEIGHTS = {"▁": .1, "a": .2, "b": .1, "ab": .3, "▁a": .05, "aba": .01, **{f"<0x{i:02X}>": 1e-4 for i in range(256)}}


def test_lattice_sums_all_segmentations(monkeypatch):
    lattice = scoring.Lattice({k: math.log(v) for k, v in WEIGHTS.items()})

    def splits(text: str) -> list[list[str]]:
        return [[text[:n], *rest] for n in range(1, len(text) + 1) if text[:n] in WEIGHTS for rest in splits(text[n:])] if text else [[]]
    words = ["abab", "a", "b", "aabb", "abaababab"]
    ways = {w: [(math.prod(WEIGHTS[p] for p in way), way) for way in splits("▁" + w)] for w in words}
    assert np.exp(lattice.scores([*words, "é"])) == pytest.approx([*(sum(x for x, _ in ways[w]) for w in words), .1 * 1e-8])
    want = Counter()
    for n, w in enumerate(words):
        for x, way in ways[w]:
            for piece in way:
                want[piece] += (n + 1) * x / sum(x for x, _ in ways[w])
    assert lattice.expected_pieces(words, [1, 2, 3, 4, 5]) == pytest.approx(want)
    assert lattice.expected_pieces(["é"], [3]) == pytest.approx({"▁": 3, "<0xC3>": 3, "<0xA9>": 3})
    whole = lattice.scores(["ab" * 40 + "a"])
    monkeypatch.setattr(scoring, "GROUP", 20)
    assert lattice.scores(["ab" * 40 + "a"]) == pytest.approx(whole)


def test_languages(spark):
    rng = random.Random(4)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ü"], "cc": ["ção", "que", "ai", "os"]}
    rows = []
    for i in range(600):
        lang = rng.choice(list(parts))
        text = " ".join("".join(rng.choices(parts[lang], k=rng.randrange(1, 4))) for _ in range(rng.choice((8, 60, 400))))
        rows.append((i, text, lang if i % 9 else None, "s", None, None))
    truth = {r[0]: r[2] for r in rows}
    rows += [(1000, None, "aa", None, None, None), (1001, "12 34 !", "aa", None, None, None), (None, "ka lo", None, None, None, None)]
    got = language.identify_languages(frame(spark, rows)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and truth.get(r.doc_id)]
    assert all(r.held_out == (remainder(r.doc_id, 3) == 1) for r in got)
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.98 * len(held) > 100
    assert {r.lang_pred for r in got if r.doc_id in (1000, 1001)} == {"und"}
    assert language.identify_languages(spark.createDataFrame([], SCHEMA)).count() == 0
    unlabelled = language.identify_languages(frame(spark, [(1, "abc", None, None, None, None)])).first()
    assert (unlabelled.lang_pred, unlabelled.score, unlabelled.rejected) == ("und", 0.0, True)


def test_copies_and_many_languages(spark):
    rows = [(i, "the same few words", "aa", "s", None, None) for i in range(6000)] + [(7000, "ein anderer Satz", "bb", "s", None, None)]
    assert {r.lang_pred for r in language.identify_languages(frame(spark, rows)).where("doc_id < 7000").collect()} == {"aa"}
    rng = random.Random(6)
    parts = {f"l{i:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzäöüéñ", k=3)) for _ in range(5)] for i in range(300)}
    rows = [(i, " ".join(rng.choices(parts[lang], k=60)), lang, "s", None, None) for i, lang in enumerate(sorted(parts) * 12)]
    model = language.train(frame(spark, rows))
    assert model.names == sorted(parts)
    held = [r for r in rows if remainder(r[0], 3) == 1]
    assert sum(model.names[model.logits(text).argmax()] == lang for _, text, lang, *_ in held) > 0.9 * len(held)
