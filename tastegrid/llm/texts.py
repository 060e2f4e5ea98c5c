"""Shared steps: reading documents, numbering rows, and adding columns that tasks compute from texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.operators.common import cut_lineage
from tastegrid.sources.tables import read_table

#: Characters that separate words, as a regular-expression class.
SPACE = r"[\x20\x09-\x0D]"
#: Texts are handed to a task's function in slices of about this many bytes.
SLICE_BYTES = 8 << 20
ROW_KEY = "__row__"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def numbered(docs: DataFrame, key: str | None, *columns: str) -> DataFrame:
    """``row`` and the named columns only.

    ``row`` is the column ``key`` where given, else a number per row.  The number
    follows the scan's layout, so it is the same each time the frame is read as
    long as ``docs`` comes straight from a table.
    """
    row = F.col(key) if key else F.monotonically_increasing_id()
    return docs.select(row.alias("row"), *columns)


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ROW_KEY, a number per row that stays the same however often the frame is computed.

    Tables read from files number their rows by file and place, which also holds when an executor is lost and the
    files are split anew.  Other frames are written out with their numbers.
    """
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("__file__"), F.col("_metadata.row_index").alias("__place__"))
    except AnalysisException:
        return cut_lineage(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()))
    files = sorted(r[0] for r in placed.select("__file__").distinct().collect())  # one short name per file
    if not files:
        return docs.withColumn(ROW_KEY, F.lit(0).cast("bigint"))
    order = docs.sparkSession.createDataFrame([(f, i << 40) for i, f in enumerate(files)], "__file__ string, __base__ bigint")
    return placed.join(F.broadcast(order), "__file__").withColumn(ROW_KEY, F.col("__base__") + F.col("__place__")).drop(
        "__file__", "__place__", "__base__")


def slices(batch: pa.RecordBatch, *columns: int, size: int | None = None) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``size`` bytes (SLICE_BYTES by default) of the text columns at the given places."""
    if not batch.num_rows:
        return
    block = np.cumsum(sum(pc.binary_length(batch.column(c)).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)) // (size or SLICE_BYTES)
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def with_text_columns(docs: DataFrame, keep: list, added: str,
                      make: Callable[[], Callable[[pa.Array], dict]]) -> DataFrame:
    """The columns ``keep`` and those of the DDL string ``added``, computed from ``text``.

    ``make`` runs once per task and returns the function that turns an Arrow array
    of texts (null counts as empty) into the added columns, by name.
    """
    source = docs.select(*keep, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("__text__"))
    schema = StructType(source.schema.fields[:-1] + StructType.fromDDL(added).fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for whole in batches:
            for batch in slices(whole, whole.num_columns - 1):
                new = compute(batch.column(batch.num_columns - 1))
                columns = [c.cast(f.type) for c, f in zip(batch.columns[:-1], arrow)]
                columns += [v.cast(f.type) if isinstance(v := new[f.name], pa.Array) else pa.array(v, f.type)
                            for f in list(arrow)[len(columns):]]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return source.mapInArrow(run, schema)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()).to_pylist()


def words_of(text) -> F.Column:
    """The words of a text column as an array; empty for null or blank texts."""
    bare = F.expr(f"btrim({text}, ' \\t\\n\\u000B\\f\\r')")
    return F.when(bare != "", F.split(bare, f"{SPACE}+")).otherwise(F.array().cast("array<string>"))
