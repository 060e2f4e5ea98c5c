"""A quality score from a sparse ensemble of rules.

Shallow trees are grown on statistics of the labelled documents.  Every path from a root is a
rule, a conjunction of comparisons.  A logistic regression with a lasso penalty weighs
all rules and leaves most at zero.  The rest become one column expression, so that scoring runs
inside Spark and each document's score can be traced to the rules it meets.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.texts import numbered, read_documents, words_of
from tastegrid.operators.common import cut_lineage
from tastegrid.sources.tables import read_table

#: Rows whose CRC-32 of the id, as text, leaves HELD_OUT modulo FOLDS lend no label.
FOLDS, HELD_OUT = 4, 2
#: Score from which a document counts as good.
GOOD = 0.7
TREES, DEPTH, PENALTY = 24, 3, 0.001
STATISTICS = ("words", "word_length", "symbols", "marks", "bars", "capitals", "digits", "distinct", "echoes", "lines", "controls")

#: Comparisons of up to DEPTH statistics: (statistic's place, "<=" or ">", bound).
Rule = tuple[tuple[int, str, float], ...]


def text_statistics() -> list[Column]:
    """STATISTICS of the columns ``text`` and ``words``; shares are per word, and 0 for texts without words."""
    n = F.size("words")
    share = lambda x: F.when(n > 0, x / n).otherwise(0.0)
    found = lambda characters: F.length("text") - F.length(F.translate("text", characters, ""))
    echoes = F.size(F.filter(F.zip_with("words", F.slice("words", F.lit(2), n), lambda a, b: a == b), lambda same: same))
    return [F.log1p(n), share(F.length("text")), share(found("#*$%&<>~^=@")), share(found("!?")), share(found("|{}[]\\")),
            share(found("ABCDEFGHIJKLMNOPQRSTUVWXYZ")), share(found("0123456789")), share(F.size(F.array_distinct("words"))),
            share(echoes), share(found("\n")), share(found("\x00\x01\x02\x03\x04\x05\x06\x07\x08\x7f�"))]


def with_statistics(docs: DataFrame, key: str | None, *keep: Column) -> DataFrame:
    """row, the columns ``keep`` and ``x``, the array of STATISTICS; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = numbered(docs, key, *keep, text.alias("text")).withColumn("words", words_of("text"))
    return rows.withColumn("x", F.array(*(c.cast("double") for c in text_statistics()))).drop("text", "words")


def tree_rules(description: str) -> set[Rule]:
    """All paths from the root of a tree, as MLlib prints it: one line per side of a split, indented by depth."""
    rules, path = set(), []
    for indent, place, sign, bound in re.findall(r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", description, re.M):
        path[len(indent) - 2:] = [(int(place), sign, float(bound))]
        rules.add(tuple(sorted(path)))
    return rules


def _holds(rule: Rule) -> Column:
    out = F.lit(True)
    for place, sign, bound in rule:
        x = F.col("x")[place]
        out = out & (x <= bound if sign == "<=" else x > bound)
    return out


@dataclass
class RuleEnsemble:
    """Weighted rules; a document's log odds of label 1 are the sum of those it meets."""

    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self) -> Column:
        """The chance of label 1, from a column ``x`` of statistics."""
        odds = sum((F.when(_holds(rule), weight).otherwise(0.0) for rule, weight in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))

    def describe(self) -> list[str]:
        """The rules as text, heaviest first."""
        return [f"{weight:+.3f} if " + " and ".join(f"{STATISTICS[i]} {sign} {bound:.4g}" for i, sign, bound in rule)
                for rule, weight in sorted(self.rules, key=lambda r: -abs(r[1]))]


def fit_rules(rows: DataFrame, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY, seed: int = 0) -> RuleEnsemble:
    """Learn from all ``rows`` (x, label 0 or 1).

    Where only one label occurs there is nothing to tell apart: the score is that label's value, or one half without rows.
    """
    share = rows.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return RuleEnsemble({None: 0.0, 0.0: -30.0, 1.0: 30.0}[share], [])
    data = cut_lineage(rows.select("x", array_to_vector("x").alias("features"), F.col("label").cast("double").alias("label")))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, featureSubsetStrategy="onethird", seed=seed).fit(data)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)))
    if not rules:  # no statistic tells the labels apart
        return RuleEnsemble(math.log(share / (1 - share)), [])
    met = data.select("label", array_to_vector(F.array(*(_holds(r).cast("double") for r in rules))).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100).fit(met)
    return RuleEnsemble(lasso.intercept, [(r, float(w)) for r, w in zip(rules, lasso.coefficients.toArray()) if w])


def score_quality(docs: DataFrame, labels: DataFrame, key: str | None = None) -> DataFrame:
    """Every document with the chance that its label is 1, learned from ``labels`` (doc_id, quality).

    Returns row, doc_id, held_out, score and predicted (1 from a score of GOOD).  Only texts enter
    a score.  Labels of held-out ids and null labels are not learned; a null id has no label and isn't held out.
    Null and empty texts are scored like any other; repeated rows count each time; an empty table gives an empty result.
    """
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False))
    rows = cut_lineage(with_statistics(docs, key, F.col("doc_id").cast("bigint").alias("doc_id"), held.alias("held_out")))
    known = labels.where("quality IN (0, 1)").select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("quality").alias("label"))
    model = fit_rules(rows.where("NOT held_out").join(known, "doc_id").select("x", "label"))
    return rows.select("row", "doc_id", "held_out", model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learned from the table of labels."""
    return score_quality(read_documents(spark, folder), read_table(spark, folder, "labels")).drop("row")
