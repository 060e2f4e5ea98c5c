"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.common import cut_lineage


def _pull_to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the least of them.

    ``links`` has (a, b).  With ``larger_only``, neighbours that are larger than the
    node move and the others stay as they are.
    """
    least = cut_lineage(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
    joined = links.join(least, "a")
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its least node.

    Alternates two steps that pull neighbourhoods to their least node, until nothing
    moves; a chain of n links takes about log(n) turns.  Each step is a grouped minimum and a join,
    so no task gathers the links of a node.
    """
    downward = lambda rows: rows.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark = lambda rows: tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first())
    links = cut_lineage(downward(links))
    state = mark(links)
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = cut_lineage(downward(_pull_to_least(cut_lineage(downward(_pull_to_least(both, True))), False)))
        last, state = state, mark(links)
        if state == last:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
