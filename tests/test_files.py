"""Written files keep labels as given."""

from __future__ import annotations

import os

from tastegrid.sources import files


def test_labels_keep_white_space(spark, scratch_dir):
    labels = [" User101", "User 5 ", "User7"]
    rows = spark.createDataFrame([(i, u, "Restaurant1", "0.5") for i, u in enumerate(labels)],
                                 "line_no bigint, user_label string, item_label string, rating string")
    files.write_answers(rows, answers := os.path.join(scratch_dir, "answers"))
    files.write_predictions(rows.drop("line_no"), predictions := os.path.join(scratch_dir, "predictions"))
    for path in (answers, predictions):
        lines = [r.value for r in spark.read.text(path).collect()]
        assert {line.split(";" if path == answers else ",")[0] for line in lines if "Restaurant1" in line} == set(labels)
