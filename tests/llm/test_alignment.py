"""Token alignment against a plain walk over each text's bytes."""

from __future__ import annotations

import bisect
import hashlib
import os
from collections import Counter

import numpy as np

from tastegrid.llm import alignment
from tests.llm.corpus import SCHEMA, corpus, frame


def plain_tokens(folder: str, rows: list[str]) -> list[tuple[list, list]]:
    """(id, start, end) of every text's tokens by both vocabularies; none where the bytes differ."""
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    tables = [table for _, table in alignment.load_tokenizers(folder)]
    out = []
    for text in rows:
        found = []
        for ids, table in zip((a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ((), ()), tables):
            end, tokens = 0, []
            for i in ids:
                tokens.append((i, end, end + len(table[i])))
                end += len(table[i])
            if b"".join(table[i] for i in ids) != (" " + text).encode():
                tokens = None
            found.append(tokens)
        out.append(tuple(found) if found and None not in found else ([], []))
    return out


def test_matches_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 5000)
    folder = os.environ["TOKENIZER_DIR"]
    rows = corpus() + [(900, "▁ marked", "en", "s", "r", 1), (901, "a\x00b\U0001f468‍\U0001f469 你好", "en", "s", "r", 1)]
    tokens = plain_tokens(folder, [r[1] or "" for r in rows])
    owners = lambda side: [token for token in side for _ in range(token[1], token[2])]
    links = [[(x[0], y[0]) for x, y in dict.fromkeys(zip(owners(a), owners(b)))] for a, b in tokens]
    counts = Counter(pair for found in links for pair in found)
    top = Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    want = Counter()
    for row, (a, b), found in zip(rows, tokens, links):
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [([], []) for _ in cuts]
        for side, of in ((0, a), (1, b)):
            for i, _, e in of:
                groups[bisect.bisect_left(cuts, e)][side].append(str(i))
        groups = ["|".join(map(",".join, g)) for g in groups]
        want[(row[0], len(a), len(b), len(groups), len(found), sum(counts[p] == top[p[1]] for p in found), sum(counts[p] for p in found),
              hashlib.sha256(";".join(groups).encode()).hexdigest() if a else "")] += 1
    got = alignment.align_tokens(frame(spark, rows), folder).drop("row").collect()
    assert Counter(map(tuple, got)) == want
    assert alignment.align_tokens(spark.createDataFrame([], SCHEMA), folder).count() == 0


def test_last_tokens():
    a, b = alignment.last_tokens(np.array([2, 5, 6, 9]), np.array([1, 3, 6, 8, 9]))
    assert a.tolist() == [2, 2, 2, 4] and b.tolist() == [2, 2, 2, 4, 4]
