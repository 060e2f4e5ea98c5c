"""Splitting ratings reproducibly and measuring prediction error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.columns import split_hash


def holdout_split(df: DataFrame, keys=("user_id", "item_id"), test_quarters: int = 1, seed: int = 0) -> DataFrame:
    """Add ``split``: 'test' for about test_quarters/4 of the rows, 'train' otherwise.

    The choice hashes the seed and the key values only, so it is the same on
    any partitioning and the two sets never overlap.
    """
    h = split_hash(seed, *keys)
    return df.withColumn("split", F.when(F.pmod(h, F.lit(4)) < test_quarters, "test").otherwise("train"))


def assign_folds(df: DataFrame, folds: int = 3, seed: int = 0, keys=("user_id", "item_id")) -> DataFrame:
    """Add ``fold`` in 0..folds-1 from a hash of the seed and key values."""
    return df.withColumn("fold", F.pmod(split_hash(seed, *keys), F.lit(folds)).cast("int"))


def error_summary(p: DataFrame, truth: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: cells, mae and rmse."""
    err = F.col(prediction) - F.col(truth)
    return p.agg(F.count(F.lit(1)).alias("cells"), F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse"))


def mae(p: DataFrame, truth: str = "rating", prediction: str = "prediction") -> float:
    return p.agg(F.avg(F.abs(F.col(prediction) - F.col(truth)))).first()[0]


def rmse(p: DataFrame, truth: str = "rating", prediction: str = "prediction") -> float:
    e = F.col(prediction) - F.col(truth)
    return p.agg(F.sqrt(F.avg(e * e))).first()[0]


def r2_per_target(p: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """R-squared per (truth, prediction) column pair, as 1 - mse / var_pop(truth)."""
    exprs = []
    for truth, pred in pairs:
        e = F.col(pred) - F.col(truth)
        exprs.append((F.lit(1.0) - F.try_divide(F.avg(e * e), F.var_pop(F.col(truth)))).alias(truth))
    return p.agg(*exprs)
