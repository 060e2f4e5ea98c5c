"""Mixing sources: raked token weights and sampling in proportion to them.

The corpus is summed into cells of source, language and topic.  Iterative
proportional fitting scales the cells' weights until the weighted tokens meet the
target share of every source, every language and every topic.  Documents are then
drawn in proportion to their cell's weight, those of rare cells more than once.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.texts import numbered, read_documents, words_of
from tastegrid.operators.common import attach_scalars, cut_lineage

DIMENSIONS = ("source", "lang", "topic")
#: Target shares are the corpus' own to this power, which lifts small sources and dampens large ones.
TEMPER = 0.7
#: Fitting ends when no total is further from its target than this, relatively, or after so many rounds.
TOLERANCE, MAX_ROUNDS = 1e-3, 25
#: So many unmet targets of a dimension are named in the log, the furthest first.
REPORTED = 20
#: A document whose weight is this quantile of all weights is drawn once; the others in proportion to it.
WHOLE_FROM = 0.9


def topic_of(text: str) -> F.Column:
    """What kind of content a text is, by its most telling mark: table, notice, contact, list or prose."""
    has = lambda pattern: F.col(text).rlike(pattern)
    return (F.when(has(r"\|[^|\n]+\|"), "table").when(has(r"(?i)licen[sc]e|copyright"), "notice")
            .when(has(r"\w@\w"), "contact").when(has(r"(?m)^[-*•] "), "list").otherwise("prose"))


def target_totals(cells: DataFrame, dimension: str, temper: float = TEMPER) -> DataFrame:
    """Target tokens per value of ``dimension``: tempered shares of the same total."""
    own = cells.groupBy(dimension).agg(F.sum("tokens").alias("own")).withColumn("lifted", F.col("own") ** temper)
    return attach_scalars(own, own.agg(F.sum("own").alias("all"), F.sum("lifted").alias("all_lifted"))).select(
        dimension, (F.col("lifted") / F.col("all_lifted") * F.col("all")).alias("target"))


def stated_totals(cells: DataFrame, dimension: str, shares: dict[str, float]) -> DataFrame:
    """Target tokens per value of ``dimension`` from the caller's shares, which are scaled to sum to 1."""
    whole = sum(shares.values())
    stated = cells.sparkSession.createDataFrame([(k, v / whole) for k, v in shares.items()], f"`{dimension}` string, share double")
    return attach_scalars(stated, cells.agg(F.sum("tokens").alias("all"))).select(dimension, (F.col("share") * F.col("all")).alias("target"))


def unmet_targets(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.01) -> list[tuple[str, str, float, float]]:
    """(dimension, value, target, weighted tokens) where they differ by more than ``tolerance``, relatively."""
    out = []
    for name, target in targets.items():
        reached = cells.groupBy(name).agg(F.sum(F.col("tokens") * F.col("weight")).alias("reached"))
        gaps = target.join(reached, name, "left").na.fill(0.0, ["reached"]).where(F.abs(F.col("reached") - F.col("target")) > tolerance * F.col("target"))
        out += [(name, *r) for r in gaps.select(name, "target", "reached").orderBy(F.abs(F.col("reached") - F.col("target")).desc(), name).limit(REPORTED).collect()]
    return out


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE, rounds: int = MAX_ROUNDS) -> DataFrame:
    """``cells`` (dimensions, tokens) with ``weight``, so that weighted tokens meet the targets.

    ``targets`` has a frame (value, target) per dimension; a value without a target gets no weight.
    """
    cells = cut_lineage(cells.withColumn("weight", F.lit(1.0)))
    for _ in range(rounds):
        fitted = cells.withColumn("off", F.lit(0.0))
        for name, target in targets.items():
            factor = fitted.groupBy(name).agg(F.sum(F.col("tokens") * F.col("weight")).alias("now")).join(target, name).select(
                name, F.coalesce(F.col("target") / F.nullif("now", F.lit(0.0)), F.lit(0.0)).alias("factor"))
            fitted = fitted.join(factor, name, "left").na.fill(0.0, ["factor"]).select(
                *DIMENSIONS, "tokens", (F.col("weight") * F.col("factor")).alias("weight"),
                F.greatest("off", F.abs(F.col("factor") - 1)).alias("off"))
            fitted = cut_lineage(fitted)
        cells = fitted.drop("off")
        if (fitted.agg(F.max("off")).first()[0] or 0.0) <= tolerance:
            break
    return cells


def mix_documents(docs: DataFrame, key: str | None = None, topic=topic_of, temper: float = TEMPER, seed: int = 17,
                  shares: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """One row per document with its cell's weight, its probability, and how often it was drawn.

    Returns row, doc_id, source, lang, topic, tokens, weight, probability (of being drawn at all), kept and
    copies.  The expected copies are in proportion to the weight, so the drawn tokens meet the targets: their whole
    part is certain and the remainder is drawn.
    ``shares`` gives target shares of tokens by dimension and value; a value it doesn't name is not drawn, and a
    dimension it doesn't name has the corpus' own shares to the power ``temper``.  Targets that can't be met are logged.
    ``topic`` makes the topic's column from the text column's name.  Null sources and
    languages are values of their own, returned as an empty string.  The draw depends on
    doc_id, text and ``seed`` alone, so repeated rows share their fate.  Documents without words
    weigh nothing in the totals and follow their cell.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    rows = numbered(docs, key, "doc_id", *(F.coalesce(c, F.lit("")).alias(c) for c in ("source", "lang")), text)
    rows = cut_lineage(rows.select(
        "row", "doc_id", "source", "lang", topic("text").alias("topic"), F.size(words_of("text")).cast("bigint").alias("tokens"),
        (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / float(1 << 53)).alias("draw")))
    cells = cut_lineage(rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").cast("double").alias("tokens")))
    shares = shares or {}
    targets = {d: cut_lineage(stated_totals(cells, d, shares[d]) if d in shares else target_totals(cells, d, temper)) for d in DIMENSIONS}
    cells = rake(cells, targets)
    for dimension, value, target, reached in unmet_targets(cells, targets):
        logging.getLogger(__name__).warning("%s %r: target of %.0f tokens, weighted %.0f", dimension, value, target, reached)
    # The weight of documents drawn once: a quantile over documents, so one pass with bounded state.
    weighed = rows.join(cells.select(*DIMENSIONS, "weight"), list(DIMENSIONS))
    whole = weighed.agg(F.percentile_approx("weight", WHOLE_FROM, 10_000).alias("whole"))
    expected = F.coalesce(F.col("weight") / F.nullif("whole", F.lit(0.0)), F.lit(1.0))
    copies = F.floor("expected") + (F.col("draw") < F.col("expected") - F.floor("expected")).cast("bigint")
    return attach_scalars(weighed, whole).withColumn("expected", expected).withColumn("copies", copies).select(
        "row", "doc_id", *DIMENSIONS, "tokens", "weight", F.least(F.lit(1.0), "expected").alias("probability"),
        (F.col("copies") > 0).alias("kept"), "copies")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its weight in the mix and how often it was drawn."""
    return mix_documents(read_documents(spark, folder)).drop("row")
