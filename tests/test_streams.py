"""Streaming jobs: the log arrives in parts with a restart between them; the final
tables must equal the batch answer, and a run with nothing new changes nothing."""

from __future__ import annotations

import os
import shutil
import tempfile

import duckdb
import pyarrow.parquet as pq
import pytest

from tastegrid.plans import streams as ST
from tests.conftest import assert_same_rows, data_dir

JOBS = {
    "stream_rating_log": (ST.stream_rating_log, ST.STREAM_RATING_LOG_SQL),
    "item_stats_stream": (ST.item_stats_stream, ST.ITEM_STATS_STREAM_SQL),
    "daily_item_activity_stream": (ST.daily_item_activity_stream, ST.DAILY_ITEM_ACTIVITY_STREAM_SQL),
}


def _store_in_parts(scale: str, parts: int = 3) -> tuple[str, list[str]]:
    """A copy of the store whose log is a folder; returns it and the log parts not yet added."""
    src = os.path.join(data_dir(), scale)
    dst = tempfile.mkdtemp(prefix="tastegrid-stream-store-")
    for t in ("diners", "restaurants"):
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    log = pq.read_table(os.path.join(src, "ratings.parquet"))
    os.makedirs(os.path.join(dst, "ratings.parquet"))
    step = -(-log.num_rows // parts)
    staged = []
    for i in range(parts):
        path = os.path.join(dst, f"part-{i}.parquet")
        pq.write_table(log.slice(i * step, step), path)
        staged.append(path)
    return dst, staged


def _add(store: str, part: str) -> None:
    os.replace(part, os.path.join(store, "ratings.parquet", os.path.basename(part)))


def _duck(store: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW ratings AS SELECT * FROM read_parquet('{store}/ratings.parquet/*.parquet')")
    for t in ("diners", "restaurants"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{store}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_stream_with_restart_equals_batch(spark, name, scale):
    job, sql = JOBS[name]
    store, staged = _store_in_parts(scale)
    out = tempfile.mkdtemp(prefix="tastegrid-stream-out-")
    _add(store, staged[0])
    job(spark, store, out)
    for part in staged[1:]:
        _add(store, part)
    first = job(spark, store, out)
    assert_same_rows(first, _duck(store), sql)
    again = job(spark, store, out)
    assert_same_rows(again, _duck(store), sql)
