"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder) that reads everything the stage
before it kept.  ``run`` writes every stage's result as a table before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm import exact_dedup, mixing, near_dedup, packing, quality
from tastegrid.llm.texts import ROW_KEY, read_documents, with_row_key
from tastegrid.operators.common import cut_lineage


def _keep(docs: DataFrame, decide, verdict: str) -> DataFrame:
    """The rows of ``docs`` for which ``decide`` returns a true ``verdict``."""
    rows = with_row_key(docs)
    kept = decide(rows, key=ROW_KEY).where(verdict).select(F.col("row").alias(ROW_KEY))
    return rows.join(kept, ROW_KEY, "left_semi").select(docs.columns)


def reject_outliers(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _keep(docs, quality.quality_verdicts, "kept")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return _keep(docs, exact_dedup.exact_duplicates, "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _keep(docs, near_dedup.near_duplicates, "first")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn by their source's, language's and topic's target weights, each as often as it was drawn."""
    rows = with_row_key(docs)
    drawn = mixing.mix_documents(rows, key=ROW_KEY).where("kept").select(F.col("row").alias(ROW_KEY), F.col("copies").alias("__copies__"))
    again = F.explode(F.sequence(F.lit(1).cast("bigint"), "__copies__")).alias("__copy__")
    return rows.join(drawn, ROW_KEY).select(*docs.columns, again).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's pieces with their place in the training sequences."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"]).drop("row")


STAGES = [
    ("quality rules", reject_outliers),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = read_documents(spark, folder)
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
