"""A small corpus for the tests, with odd rows.  All texts, names and credentials in it are made up."""

from __future__ import annotations

import random

SPACES = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id bigint, text string, lang string, source string, row string, piece int"


def sentence(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def corpus(seed: int = 3) -> list[tuple]:
    """Rows of SCHEMA: plain texts, copies, nulls, repeated rows and ids, blank and long texts, clashing columns."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.randrange(20, 160)) for _ in range(60)]
    texts += [texts[0], texts[0].replace(" ", "\n"), texts[1] + "  ", None, "", " \t\n", "a", "é ü x  y"]
    texts += ["same line here\n" * 9 + texts[2], "# $ % | < >" * 12, "\U0001f600 " * 30, sentence(rng, 9000, 5000)]
    texts += [texts[3] + " extra", "a b c d e f g h " * 20, "<|endoftext|> and more <|endoftext|>", "x" * 9000]
    rows = [(i, t, ("en", "de", None)[i % 3 if i % 5 else 0], f"s{i % 2}" if i % 7 else None, "r", 1) for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5], (None, texts[4], None, None, None, None), (7, "another text with a repeated id", "en", "s1", "r", 1)]


def frame(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
