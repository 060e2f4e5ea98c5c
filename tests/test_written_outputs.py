"""Jobs that write tables or files: what they write can be read back, and a rerun writes the same."""

from __future__ import annotations

import os

from tastegrid.plans import predictions, store
from tastegrid.plans.base import load_valid
from tests.conftest import rows_of, scale_folder


def test_merged_store_is_a_store(spark, scratch_dir):
    out = os.path.join(scratch_dir, "store")
    for _ in range(2):
        merged = store.merge_rating_upload(spark, scale_folder("sf0.001"), out=out)
        assert spark.read.parquet(f"{out}/ratings.parquet").columns == ["user_id", "item_id", "rating", "rated_at"]
        items = [r.item_id for r in spark.read.parquet(f"{out}/restaurants.parquet").collect()]
        want = merged.where(merged["item_id"].isin(items)).select("user_id", "item_id", "rating")
        assert rows_of(load_valid(spark, out).collect(), 4) == rows_of(want.collect(), 4)


def test_leaderboard_is_written_in_order(spark, scratch_dir):
    out = os.path.join(scratch_dir, "board")
    board = predictions.compare_predictors(spark, scale_folder("sf0.001"), ("baseline", "normal"), folds=2, out=out)
    written = spark.read.option("header", True).csv(out)
    assert written.columns == ["algorithm", "test_rmse", "fit_time", "test_time"]
    assert [r.algorithm for r in written.collect()] == [r.algorithm for r in board.collect()]


def test_template_and_predictions_from_files(spark, scratch_dir):
    # Requests and predictions made up for the test.
    template, source = os.path.join(scratch_dir, "template.csv"), os.path.join(scratch_dir, "files")
    os.makedirs(source)
    with open(template, "w") as lines:
        lines.write("User1;Restaurant2;?\nUser3;Restaurant4;\n")
    with open(os.path.join(source, "a.csv"), "w") as lines:
        lines.write("user_label,item_label,rating\nUser3,Restaurant4,1.5\n")
    folder = scale_folder("sf0.001")
    parsed = store.parse_request_template(spark, folder, template=template).orderBy("line_no").collect()
    assert [(r.user_id, r.item_id) for r in parsed] == [(1, 2), (3, 4)]
    filled = store.fill_template_from_file(spark, folder, "a.csv", template=template, source=source).collect()
    assert [(r.user_label, r.item_label, r.rating) for r in filled] == [("User3", "Restaurant4", 1.5)]
