"""Moving between the wide upload, the long ratings table and full grids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.columns import is_valid_rating, item_label
from tastegrid.operators.catalogue import catalogue_of
from tastegrid.operators.ordering import positions


def item_columns(wide: DataFrame, prefix: str = "restaurant") -> list[tuple[int, str]]:
    """(item_id, column) for each ``<prefix><K>`` column, in id order."""
    out = []
    for c in wide.columns:
        if c.lower().startswith(prefix.lower()) and c[len(prefix):].isdigit():
            out.append((int(c[len(prefix):]), c))
    return sorted(out)


def unpivot_ratings(wide: DataFrame, id_col: str, prefix: str = "restaurant") -> DataFrame:
    """One row per (row id, rated item) of a wide matrix.

    Cells that are not a number in the scale (the unrated marker, blanks, NaN,
    out-of-scale values) give no row.  A narrow projection: no shuffle.
    """
    cols = item_columns(wide, prefix)
    cells = F.array(*[F.struct(F.lit(k).cast("bigint").alias("item_id"),
                               F.col(c).cast("double").alias("rating")) for k, c in cols])
    long = wide.select(F.col(id_col), F.explode(cells).alias("cell"))
    return long.select(id_col, "cell.item_id", "cell.rating").where(is_valid_rating("rating"))


def pivot_ratings(r: DataFrame, columns: list[int], index: str = "user_id", prefix: str | None = None) -> DataFrame:
    """A row per ``index`` and a column for each of the stated ids of the other side; repeated pairs are averaged.

    With index "user_id" the columns are restaurants, with "item_id" users; ``prefix`` stands before the
    ids in their names.  Unrated cells are null.  Ids that are not listed are left out, as is an
    index that rated none of the listed ones.
    """
    other = {"user_id": "item_id", "item_id": "user_id"}[index]
    prefix = prefix if prefix is not None else {"item_id": "restaurant", "user_id": "user"}[other]
    wide = r.where(F.col(other).isin(columns)).groupBy(index).pivot(other, columns).agg(F.avg("rating"))
    return wide.select(index, *(F.col(f"`{c}`").alias(f"{prefix}{c}") for c in columns))


def number_lines(wide: DataFrame, line_col: str = "line_no", name: str = "user_id") -> DataFrame:
    """Ids 1..n by line position (the rank of ``line_col``)."""
    return positions(wide, [F.col(line_col).asc()], name="_pos").withColumn(
        name, (F.col("_pos") + 1).cast("bigint")).drop("_pos")


def items_table(wide: DataFrame, prefix: str = "restaurant") -> DataFrame:
    """(item_id, item_label) for each item column of the upload."""
    spark = wide.sparkSession
    ids = [k for k, _ in item_columns(wide, prefix)]
    return spark.createDataFrame([(k,) for k in ids], "item_id bigint").select(
        "item_id", item_label("item_id").alias("item_label"))


def rating_vectors(v: DataFrame, width: int = 100) -> DataFrame:
    """One zero-filled array per user; element k (from 1) is the rating of item k.

    Per-user groups hold at most one rating per catalogue item, so gathering a
    user's ratings into a map is bounded.
    """
    per_user = v.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("item_id"), F.col("rating")))).alias("m"))
    vec = F.transform(F.sequence(F.lit(1).cast("bigint"), F.lit(width).cast("bigint")),
                      lambda k: F.coalesce(F.element_at(F.col("m"), k), F.lit(0.0)))
    return per_user.select("user_id", vec.alias("ratings"))


def complete_grid(v: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Every registered user x every catalogue item, with the valid rating or NULL.

    Each user meets the catalogue in ranges of bounded size, which are exploded;
    the grid then meets the ratings in one join on the pair.
    """
    grid = catalogue_of(items).beside(users.select("user_id").distinct()).select(
        "user_id", F.explode("catalogue").alias("item_id"))
    out = grid.join(v.select("user_id", "item_id", "rating"), ["user_id", "item_id"], "left")
    return out.withColumn("is_missing", F.col("rating").isNull())


def missing_cells(v: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Cells of registered users with no valid rating.

    Each user's rated items are gathered and subtracted from each range of the
    catalogue, so the grid of all cells is never built.
    """
    rated = v.groupBy("user_id").agg(F.collect_set("item_id").alias("rated"))
    per_user = users.select("user_id").distinct().join(rated, "user_id", "left")
    per_user = catalogue_of(items).beside(per_user)
    gaps = F.array_except(F.col("catalogue"), F.coalesce(F.col("rated"), F.array().cast("array<bigint>")))
    return per_user.select("user_id", F.explode(gaps).alias("item_id"))
