"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders
(and ``odd``, a small copy with nulls, repeated rows and repeated keys) is
named by the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import SparkSession

from snaptrack.session import build_session

TABLES = ["address_rows", "gazetteer_rows", "geonames_rows", "code_snapshots", "change_log",
          "rename_rules", "boundary_rules", "abbrev_rules", "release_catalog"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    ckpt = tempfile.mkdtemp(prefix="snaptrack-test-")
    # Local mode runs the executors inside the driver JVM; give it room.
    return build_session("local[4]", 4, extra={"spark.checkpoint.dir": ckpt,
                                               "spark.driver.memory": "4g"})


def duck(folder: str):
    """A DuckDB connection with every table of ``folder`` as a view of its name."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(v) for v in r) for r in cur.fetchall())


def assert_same_rows(got: tuple, want: tuple) -> None:
    gcols, grows = got
    wcols, wrows = want
    assert gcols == wcols
    missing = wrows - grows
    extra = grows - wrows
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")
