"""Random forests: imputing the taste sheet's targets, and reconstructing clusters of complete users."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators.forests import impute_forest
from tastegrid.operators.reconstruction import reconstruct_clusters
from tastegrid.plans.base import load_valid
from tastegrid.sources.files import write_table
from tastegrid.sources.tables import TASTE_SHEET, read_clustered_users, read_item_ids, read_table

FEATURES = [f"i{n}" for n in range(6)]
TARGETS = [f"j{n}" for n in range(6)]


def impute_forest_targets(spark: SparkSession, folder: str, out: str | None = None, seed: int = 0) -> DataFrame:
    """Incomplete taste-sheet rows with every missing target predicted by its own forest.

    The held-out R-squared per target and their mean are kept in
    ``impute_forest_targets.last_r2`` and, with ``out``, written beside the rows.
    """
    sheet = read_table(spark, folder, TASTE_SHEET).select("row_id", *FEATURES, *TARGETS)
    filled, r2 = impute_forest(sheet, "row_id", FEATURES, TARGETS, seed=seed)
    impute_forest_targets.last_r2 = r2.first().asDict()
    if out:
        write_table(filled, os.path.join(out, "filled_rows"))
        write_table(r2, os.path.join(out, "r2"))
    return filled


impute_forest_targets.last_r2 = None


def reconstruct_cluster_forest(spark: SparkSession, folder: str, groups: list[int] | None = None, trees: int = 100) -> DataFrame:
    """Fitted ratings and R-squared for the complete users of every cluster, or of the given rank groups' clusters."""
    return reconstruct_clusters(load_valid(spark, folder), read_clustered_users(spark, folder, groups), read_item_ids(spark, folder), trees)
