"""Store, upload, template and split jobs against their reference SQL on the small and odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tastegrid.plans import store as S
from tests.conftest import data_dir


def test_holdout_split_is_disjoint_and_reproducible(spark):
    folder = os.path.join(data_dir(), "sf0.001")
    a = S.holdout_split(spark, folder, seed=3)
    b = S.holdout_split(spark, folder, seed=3)
    assert a.exceptAll(b).count() == 0
    per_pair = a.groupBy("user_id", "item_id").agg(F.count_distinct("split").alias("n"))
    assert per_pair.where("n > 1").count() == 0
    share = a.where(F.col("split") == "test").count() / a.count()
    assert 0.2 < share < 0.3
