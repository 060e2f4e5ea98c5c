"""Whole jobs from the log to answers, the wide table, and forests over clusters of complete users."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tastegrid.operators.reshape import pivot_ratings, unpivot_ratings
from tastegrid.plans import  store
from tastegrid.plans.base import load_valid
from tests.conftest import  rows_of, scale_folder

LOOKUP = """SELECT line_no, user_label, item_label, found.rating FROM prediction_requests {how} JOIN
(SELECT 'User' || user_id AS user_label, 'Restaurant' || item_id AS item_label, rating FROM cells) AS found USING (user_label, item_label)"""


def cells_view(con, *queries: str) -> None:
    con.execute("CREATE TABLE cells AS " + " UNION ALL ".join(f"SELECT user_id, item_id, rating FROM ({q})" for q in queries))


def test_pivot_is_undone_by_unpivot(spark):
    folder = scale_folder("sf0.001")
    v = load_valid(spark, folder).select("user_id", "item_id", "rating")
    assert rows_of(map(tuple, unpivot_ratings(store.pivot_ratings(spark, folder), "user_id").collect())) == rows_of(map(tuple, v.collect()))
    twice = spark.createDataFrame([(1, 5, 2.0), (1, 5, 4.0), (2, 5, 1.0), (1, 6, None)], "user_id bigint, item_id bigint, rating double")
    turned = pivot_ratings(twice, [1, 2, 3], "item_id")
    assert turned.columns == ["item_id", "user1", "user2", "user3"]
    assert sorted(map(tuple, turned.collect())) == [(5, 3.0, 1.0, None), (6, None, None, None)]
