"""The corpus pipeline end to end."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from tests.llm.corpus import frame, sentence


def test_stages(spark, scratch_dir):
    rng = random.Random(12)
    clean = [sentence(rng, 120, 3000) for _ in range(120)]
    rows = [(i, t, "en", f"s{i % 3}", "r", 1) for i, t in enumerate(clean)]
    rows += [(500, clean[0] + "  ", "en", "s1", "r", 1), (501, "spam " * 300, "en", "s1", "r", 1), (502, None, None, None, None, None),
             (None, clean[1] + " end", "en", "s1", "r", 1), rows[7], (8, clean[9], "en", "s0", "r", 1)]
    path = os.path.join(scratch_dir, "documents.parquet")
    frame(spark, rows).write.parquet(path)
    docs, kept = spark.read.parquet(path), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, scratch_dir).write.parquet(out := os.path.join(scratch_dir, str(k)))
        docs = spark.read.parquet(out)
        kept.append(docs.count())
        if k < 4:
            assert docs.columns == columns
    assert kept[0] == len(rows) - 2  # no spam, no empty text
    assert kept[1] == kept[0] - 3  # the text with more blanks, the repeated row and the text under another id
    assert kept[2] == kept[1] - 1
    assert kept[3] == kept[4] > 0
    assert corpus_pipeline.run(spark, scratch_dir).count() == kept[4]
