"""Multi-target imputation with one MLlib random forest per target.

Rows whose targets are all present train the forests (on a seeded 75% of
them; the other 25% measure R-squared per target).  Rows missing any target
keep their present values and get each missing one from its forest.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.columns import split_hash
from tastegrid.operators.evaluation import r2_per_target


def complete_mask(targets: list[str]):
    return F.expr(" AND ".join(f"{t} IS NOT NULL" for t in targets))


def impute_forest(df: DataFrame, key: str, features: list[str], targets: list[str], trees: int = 100,
                  max_depth: int = 30, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Returns (filled incomplete rows, one-row R-squared table with a column per target and ``mean_r2``)."""
    complete = df.where(complete_mask(targets))
    incomplete = df.where(~complete_mask(targets))
    vec = VectorAssembler(inputCols=features, outputCol="features")
    split = vec.transform(complete).withColumn("_test", F.pmod(split_hash(seed, key), F.lit(4)) == 0).persist()
    train, test = split.where(~F.col("_test")), split.where(F.col("_test"))
    scored_test, filled = test, vec.transform(incomplete)
    for t in targets:
        model = RandomForestRegressor(featuresCol="features", labelCol=t, predictionCol=f"_p_{t}", numTrees=trees,
                                      maxDepth=max_depth, featureSubsetStrategy="all", seed=seed).fit(train)
        scored_test = model.transform(scored_test)
        filled = model.transform(filled).withColumn(t, F.coalesce(F.col(t), F.col(f"_p_{t}"))).drop(f"_p_{t}")
    r2 = r2_per_target(scored_test, [(t, f"_p_{t}") for t in targets])
    r2 = r2.withColumn("mean_r2", sum((F.col(t) for t in targets), F.lit(0.0)) / F.lit(len(targets)))
    return filled.select(key, *features, *targets), r2
