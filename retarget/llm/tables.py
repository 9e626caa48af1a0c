"""Intermediate tables that survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retarget.config import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the session's shared folder and read it
    back, so later steps neither recompute it nor depend on executors' disks."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Ids of at most this many rows are sent to all tasks.
FEW_IDS = 2_000_000


def sought(rows: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """``rows`` without those whose key is not among the distinct ``keys`` of a stored table, before any row moves.
    Where the keys are many, all rows stay, for a join to sort out."""
    return rows.join(F.broadcast(keys), key, "left_semi") if keys.count() <= FEW_IDS else rows


def matching(rows: DataFrame, others: DataFrame, key: str = "id") -> DataFrame:
    """``rows`` joined to ``others``, which has one row for each key.  Where the keys are few, rows
    without a match are left out before any row moves."""
    others = stored(others, "matches")
    return sought(rows, others.select(key), key).join(others, key)
