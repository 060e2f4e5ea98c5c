"""Hard negatives against a plain search over all rows.  The vectors are made up for the test."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tastegrid.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, score string, id string"


def plain_search(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    rows = {r[0]: (r[1], [math.floor(256 * x) for x in r[2]]) for r in rows}
    out = set()
    for a in anchors & set(rows):
        label, own = rows[a]
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, lab == label) for i, (lab, v) in rows.items() if i != a)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            near = [(n, i) for n, i, same in scored if not same and 50 * -p <= 100 * -n <= 95 * -p][:3]
            out |= {(a, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(near)}
    return out


def test_matches_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_TILE", 7)
    monkeypatch.setattr(hard_negatives, "ROW_TILE", 60)
    rng = random.Random(5)
    good = [(i, rng.randrange(3), [rng.choice((-0.5, 0.0, 0.25, 0.3, 1.0)) for _ in range(4)], None, None) for i in range(300)]
    good += [(300 + i, i % 2, [0.3, 0.3, 0.3, 0.3], None, None) for i in range(60)]  # one vector many times over
    odd = [(1000, None, [1.0] * 4, None, None), (1010, 1, None, None, None), (1020, 1, [1.0, None, 1.0, 1.0], None, None),
           (1030, 1, [1.0, float("nan"), 1.0, 1.0], None, None), (None, 1, [1.0] * 4, None, None), good[0], good[10]]
    frame = spark.createDataFrame(good + odd, SCHEMA).repartition(5)
    got = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    want = plain_search(good, {i for i in range(0, 1040, 10)})
    assert len(got) == len(want) > 100
    assert {tuple(r) for r in got} == want


def test_large_scores_and_empty_table(spark):
    big = [(i, i % 2, [3e4 * (i + 1), 1.0], None, None) for i in range(12)]
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(big, SCHEMA), F.col("vec_id") == 3).collect()
    assert {tuple(r) for r in got} == plain_search(big, {3}) and got
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0

