"""Language identification by averaged hashed subword embeddings and a linear softmax.

The classifier learns in numpy from a bounded sample of labelled documents, as whole
texts and as short passages of them.  Part of the sample is set aside to calibrate its
confidence and the score under which a text is better left undecided.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.texts import numbered, read_documents, with_text_columns
from tastegrid.operators.common import broadcast_if_small, cut_lineage

#: Documents whose id has this remainder are held out.
FOLDS, HELD_OUT = 3, 1
#: The sample that the model is fitted on: about SAMPLE distinct texts in all, shared among the languages, with
#: FEWEST to PER_LANGUAGE of each, or all that a rarer language has.  Of each, a passage of up to PASSAGE characters counts.
SAMPLE, PER_LANGUAGE, FEWEST, PASSAGE = 8000, 800, 5, 4000
BUCKETS, WIDTH, EPOCHS, RATE = 1 << 15, 16, 4, 0.5
#: Share of the set-aside texts with the right language that the rejection bound may cost.
LOST = 0.01
UNDECIDED = "und"


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def subwords(text: str) -> np.ndarray:
    """Buckets of the one to four characters long pieces of words, with a blank at each word's ends."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, np.int64)
    points = np.r_[0, np.where(letter, points, 0), 0].astype(np.uint32)
    points = points[np.r_[True, (points[1:] > 0) | (points[:-1] > 0)]]
    out, mixed = [], np.zeros(len(points), np.uint32)
    for n in range(4):
        mixed = (mixed[:len(points) - n] ^ points[n:]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        inside = points[1:len(points) - n] > 0 if n > 1 else slice(None)  # no blank in the middle
        out.append(mixed[:-1][inside] if n > 1 else mixed)
        if len(points) <= n + 1:
            break
    return (np.concatenate(out) % BUCKETS).astype(np.int64)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


class LanguageModel:
    """``table`` has each bucket's part in each language's logit; ``heat`` and ``bound`` calibrate them."""

    def __init__(self, names: list[str], table: np.ndarray, heat: float = 1.0, bound: float = 0.0):
        self.names, self.table, self.heat, self.bound = names, table, heat, bound

    def logits(self, text: str) -> np.ndarray | None:
        """Mean over the text's subwords; None without letters."""
        found = subwords(text)
        if not len(found):
            return None
        total = sum((self.table[found[i:i + 65536]].sum(0, dtype=np.float64) for i in range(0, len(found), 65536)))
        return total / len(found)


def fit(texts: list[str], labels: list[str], seed: int = 11) -> LanguageModel:
    """Stochastic gradient descent over embeddings and softmax; every fifth text calibrates."""
    names = sorted(set(labels))
    places = {name: i for i, name in enumerate(names)}
    rng = np.random.default_rng(seed)
    examples, aside = [], []
    for k in rng.permutation(len(texts)):
        text, label = texts[k], places[labels[k]]
        start, length = rng.integers(0, max(1, len(text) - 20)), rng.integers(20, 200)
        for part in (text, text[start:start + length]):
            (aside if k % 5 == 0 else examples).append((part, label))
    vectors, weights = rng.normal(0, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32), np.zeros((WIDTH, len(names)), np.float32)
    prepared = [(found, label) for part, label in examples if len(found := subwords(part))]
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for k in rng.permutation(len(prepared)):
            found, label = prepared[k]
            if len(found) > 2000:
                found = found[rng.integers(0, len(found), 2000)]
            mean = vectors[found].mean(0)
            error = softmax(mean @ weights)
            error[label] -= 1
            back = weights @ error
            weights -= rate * np.outer(mean, error)
            np.subtract.at(vectors, found, rate / len(found) * 20 * back)
    model = LanguageModel(names, vectors @ weights)
    checked = [(x, label) for part, label in aside if (x := model.logits(part)) is not None]
    if checked:
        logits, truth = np.array([x for x, _ in checked]), np.array([y for _, y in checked])
        loss = lambda heat: -np.log(softmax(logits * heat)[np.arange(len(truth)), truth] + 1e-9).mean()
        model.heat = min((2.0 ** (k / 2) for k in range(-8, 13)), key=loss)
        sure = softmax(logits * model.heat)
        right = sure.max(1)[sure.argmax(1) == truth]
        model.bound = float(np.quantile(right, LOST)) if len(right) else 0.0
    return model


def train(docs: DataFrame) -> LanguageModel | None:
    """A model from ``docs`` (doc_id, text, lang) without the held-out ones; None without labelled texts.

    The sample is drawn by a hash of the text, so it is the same each time and copies count once.  Every language
    gives at least one text.
    """
    rows = docs.select("text", "lang", F.xxhash64("text", F.lit(5)).alias("draw"), _held_out().alias("held")).where(
        "NOT held AND lang IS NOT NULL AND text IS NOT NULL")
    sizes = cut_lineage(rows.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n"), F.min("draw").alias("first")))
    languages = sizes.count()
    if not languages:
        return None
    wanted = max(FEWEST, min(PER_LANGUAGE, SAMPLE // languages))
    chosen = (F.pmod("draw", F.lit(1_000_000)) < 1_000_000 * wanted / F.col("n")) | (F.col("draw") == F.col("first"))
    start = F.pmod("draw", F.greatest(F.length("text") - PASSAGE, F.lit(1))) + 1
    sample = rows.join(broadcast_if_small(sizes, 100_000), "lang").where(chosen).select(
        "lang", "draw", F.substring("text", start, F.lit(PASSAGE)).alias("text")).groupBy("lang", "draw").agg(F.min("text").alias("text"))
    sample = sample.orderBy("draw", "lang").collect()
    return fit([r.text for r in sample], [r.lang for r in sample])


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def identify_languages(docs: DataFrame, key: str | None = None) -> DataFrame:
    """Every document with the language predicted from its whole text.

    Returns row, doc_id, held_out, lang_pred, score (calibrated probability) and
    rejected (true where the score is too low to rely on).  Texts that are null or have no letter are ``und``
    with score 0, as are all texts if no labelled one is there to learn from.  Documents whose
    CRC-32 of the id, as text, leaves ``HELD_OUT`` modulo ``FOLDS`` are not learned from.
    """
    model = train(docs)

    def make():
        def predict(texts: pa.Array) -> dict:
            names, scores, rejected = [], [], []
            for text in texts.to_pylist():
                logits = model.logits(text) if model else None
                chances = softmax(logits * model.heat) if logits is not None else np.zeros(1)
                names.append(UNDECIDED if logits is None else model.names[int(chances.argmax())])
                scores.append(float(chances.max()))
                rejected.append(logits is None or scores[-1] < model.bound)
            return {"lang_pred": names, "score": scores, "rejected": rejected}
        return predict

    rows = numbered(docs, key, "doc_id", _held_out().alias("held_out"), "text")
    return with_text_columns(rows, ["row", "doc_id", "held_out"], "lang_pred string, score double, rejected boolean", make)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language."""
    return identify_languages(read_documents(spark, folder)).drop("row")
