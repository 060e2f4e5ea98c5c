"""Rule ensembles: paths of printed trees, compiled scores against plain Python, and held-out accuracy.  The texts are made up."""

from __future__ import annotations

import math
import random
import zlib

import pytest

from tastegrid.llm import rules
from tests.llm.corpus import SCHEMA, corpus, frame, sentence

LABELS = "doc_id bigint, quality int, toxic int"


def test_tree_paths():
    printed = ("DecisionTreeClassificationModel: depth=2\n  If (feature 1 <= 0.5)\n   If (feature 0 <= 2.0)\n    Predict: 0.0\n"
               "   Else (feature 0 > 2.0)\n    Predict: 1.0\n  Else (feature 1 > 0.5)\n   Predict: 1.0\n")
    low, high = (1, "<=", 0.5), (1, ">", 0.5)
    assert rules.tree_rules(printed) == {(low,), ((0, "<=", 2.0), low), ((0, ">", 2.0), low), (high,)}


def test_scores_are_sums_of_rules(spark):
    model = rules.RuleEnsemble(0.25, [(((0, "<=", 1.0),), 2.0), (((0, ">", 0.0), (1, "<=", 3.0)), -1.5)])
    points = [(-1.0, 0.0), (0.5, 3.0), (2.0, 2.0), (2.0, 4.0)]
    got = spark.createDataFrame([(list(p),) for p in points], "x array<double>").select("x", model.score()).collect()
    for (x, y), score in got:
        odds = 0.25 + 2.0 * (x <= 1) - 1.5 * (x > 0 and y <= 3)
        assert score == pytest.approx(1 / (1 + math.exp(-odds)))
    assert model.describe()[0] == "+2.000 if words <= 1"


def test_learns_quality(spark):
    rng, rows, labels = random.Random(8), corpus(), []
    for i in range(1000, 2200):
        text, good = sentence(rng, rng.randrange(30, 200)), rng.random() < 0.8
        spoiled = rng.choice((text.upper().replace(" ", "!! "), text.replace(" ", "$$$ "), " ".join([text.split()[0]] * 60)))
        rows.append((i, text if good else spoiled, None, None, None, None))
        labels.append((i, int(good), 0))
    truth = {i: q for i, q, _ in labels}
    odd = [(1, None, None), (None, 1, 1), (2, 7, 0), labels[0]]
    got = rules.score_quality(frame(spark, rows), spark.createDataFrame(labels + odd, LABELS)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got)
    held = [r for r in got if r.held_out and r.doc_id in truth]
    assert sum(r.predicted == truth[r.doc_id] for r in held) >= 0.98 * len(held) > 200


def test_without_labels(spark):
    none, empty = spark.createDataFrame([], LABELS), spark.createDataFrame([], SCHEMA)
    assert {r.score for r in rules.score_quality(frame(spark, corpus()), none).collect()} == {0.5}
    assert rules.score_quality(empty, none).count() == 0
    same = spark.createDataFrame([(i, 1, 0) for i in range(40)], LABELS)
    assert min(r.score for r in rules.score_quality(frame(spark, corpus()), same).collect()) > 0.99
