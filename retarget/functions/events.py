"""Predicates on activity events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retarget.schema import BUY, SEARCH


def is_valid_search() -> Column:
    """A search: the action is exactly ``search`` (case and spaces count) and the
    shopper, category and product are known."""
    return (
        (F.col("action") == F.lit(SEARCH))
        & F.col("user_id").isNotNull()
        & F.col("category_id").isNotNull()
        & F.col("product_id").isNotNull()
    )


def is_valid_buy() -> Column:
    """A purchase: the action is exactly ``buy`` and the shopper and category are known."""
    return (
        (F.col("action") == F.lit(BUY))
        & F.col("user_id").isNotNull()
        & F.col("category_id").isNotNull()
    )


def one_per_event(df: DataFrame) -> DataFrame:
    """Drop repeated deliveries of the same event.

    Rows that share an arrival ``seq`` are copies of one event, equal in every
    column, so a ``distinct`` over the projected columns (``seq`` among them) keeps
    exactly one row per event.  It plans as a hash aggregation that removes copies
    in each task before the shuffle, where keeping one row per ``seq`` alone would
    need a sort-based aggregation.  Inputs without ``seq`` are returned unchanged.
    Filter and project before calling this: the shuffle carries only those columns.
    """
    if "seq" in df.columns:
        return df.distinct()
    return df


def in_small_parts(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by ``keys`` over all of the session's shuffle partitions.

    For jobs whose tasks hold most of their rows in memory, in aggregations or sorts.  Adaptive execution
    merges partitions until they have a given size as compressed shuffle files, and rows of a few
    numbers take ten times that in memory; it leaves a partitioning with a given number as it is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def utc_seconds(text: str) -> int:
    """Seconds since the epoch of a ``yyyy-MM-dd[ HH:mm:ss]`` UTC time."""
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    return int(dt.datetime.strptime(text, fmt).replace(tzinfo=dt.timezone.utc).timestamp())


def utc_literal(text: str) -> Column:
    """A UTC time as a timestamp literal, whatever the session time zone."""
    return F.timestamp_seconds(F.lit(utc_seconds(text)))


def normalize_event_time(text: Column) -> Column:
    """A log time in either format, ``yyyy-MM-dd HH:mm:ss`` or the older
    ``dd/MMM/yyyy:HH:mm:ss``, as a UTC timestamp; null when neither matches.
    The explicit zero offset makes the result independent of the session zone."""
    utc = F.concat(text, F.lit(" +0000"))
    return F.coalesce(
        F.try_to_timestamp(utc, F.lit("yyyy-MM-dd HH:mm:ss Z")),
        F.try_to_timestamp(utc, F.lit("dd/MMM/yyyy:HH:mm:ss Z")),
    )


def whole_days_since(ts: Column, start: str) -> Column:
    """Whole days from ``start`` (a UTC time) to ``ts``, rounded down."""
    return F.floor((F.unix_seconds(ts) - F.lit(utc_seconds(start))) / F.lit(86400))
