"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pytest

from tastegrid.session import build_session

STORE_TABLES = ("ratings", "diners", "restaurants", "rating_matrix", "prediction_requests",
                "imputed_cells", "segments", "taste_sheet")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_folder(sf: str) -> str:
    return os.path.join(data_dir(), sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tastegrid-tests-")
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tastegrid-run-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in STORE_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, digits: int):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, bool)):
        return round(float(value), digits) + 0.0
    return value


def rows_of(records, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records),
                  key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same_rows(spark_df, con, sql: str, digits: int = 6):
    """Compare a Spark result with a DuckDB query, order-insensitively, doubles to ``digits``."""
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    want = rows_of(con.execute(sql).fetchall(), digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= 10 ** (-digits + 1) * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
