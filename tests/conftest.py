"""Shared fixtures: a local Spark session, test-data folders and a DuckDB runner."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retarget.config import apply_job_settings

TABLES = [
    "activity", "activity_messages", "legacy_lines", "users", "name_lines", "blocklist", "categories",
    "stored_searches", "search_lists", "deletions", "ad_requests",
]


def data_dir(name: str) -> str:
    """A test-data folder (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under
    ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="retarget-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("retarget-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(scratch)
    apply_job_settings(session)
    return session


@pytest.fixture(scope="session")
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="retarget-scratch-")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def spark_rows(df: DataFrame) -> Counter:
    """Rows of a DataFrame as a multiset of plain tuples, timestamps as UTC micros."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return Counter(tuple(_norm(x) for x in r) for r in df.select(*cols).collect())


def duck_connection(folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
