"""Forest imputation keeps present values, fills every gap and returns only incomplete rows."""

from __future__ import annotations

import os

import pandas as pd

from tastegrid.operators.forests import impute_forest
from tastegrid.plans.forests import FEATURES, TARGETS
from tests.conftest import data_dir


def test_forest_fill_laws(spark):
    path = os.path.join(data_dir(), "sf0.001", "taste_sheet.parquet")
    sheet = spark.read.parquet(path)
    filled, r2 = impute_forest(sheet, "row_id", FEATURES, TARGETS, trees=10, max_depth=6)
    got = filled.toPandas().set_index("row_id")
    src = pd.read_parquet(path).set_index("row_id")
    incomplete = src[src[TARGETS].isna().any(axis=1)]
    assert set(got.index) == set(incomplete.index)
    assert int(got.isna().sum().sum()) == 0
    got = got.loc[incomplete.index]
    for c in FEATURES + TARGETS:
        present = incomplete[c].notna()
        assert (got.loc[present, c] == incomplete.loc[present, c]).all()
    row = r2.first()
    assert row["mean_r2"] == sum(row[t] for t in TARGETS) / len(TARGETS)
