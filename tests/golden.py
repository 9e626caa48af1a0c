"""Hand-made rows for unit tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

ACTIVITY_SCHEMA = (
    "seq long, batch_id int, event_time timestamp, username string, user_id long, "
    "product_id long, category_id long, action string"
)


def _t(s: str) -> dt.datetime:
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")


# seq, batch, time, user name, user id, product, category, action
GOLDEN_LOG = [
    (1, 1, "2017-02-10 10:00:00", "ann", 1, 1111, 1, "search"),
    (2, 1, "2017-02-10 10:00:01", "ann", 1, 1112, 1, "search"),
    (3, 1, "2017-02-10 10:00:01", "ann", 1, 1113, 1, "search"),
    (4, 1, "2017-02-10 10:00:02", "ann", 1, 1112, 1, "search"),
    (5, 1, "2017-02-10 10:00:03", "ann", 1, 1114, 1, "search"),
    (6, 1, "2017-02-10 10:00:03", "ann", 1, 2221, 2, "search"),
    (7, 1, "2017-02-10 10:00:03", "bob", 2, 1111, 1, "search"),
    (8, 1, "2017-02-10 10:00:04", "bob", 2, 1112, 1, "buy"),
    (9, 1, "2017-02-10 10:00:05", "bob", 2, 1113, 1, "search"),
    (10, 1, "2017-02-10 10:00:05", "bob", 2, 2222, 2, "search"),
    (11, 1, "2017-02-10 10:00:06", "cyd", 3, 1112, 1, "buy"),
    (12, 1, "2017-02-10 10:00:07", "dee", 4, 1111, 1, "buy"),
    (13, 1, "2017-02-10 10:00:08", "dee", 4, 3331, 3, "Search"),
    (14, 2, "2017-02-10 10:01:00", "ann", 1, 2221, 2, "buy"),
    (15, 2, "2017-02-10 10:01:01", "cyd", 3, 1114, 1, "search"),
    (16, 2, "2017-02-10 10:01:02", "bob", 2, 2223, 2, "search"),
    (17, 2, "2017-02-10 10:01:03", "dee", 4, 1112, 1, "buy"),
    (18, 2, "2017-02-10 10:01:04", "eve", 5, 1115, 1, "search"),
    (19, 2, "2017-02-10 10:01:05", "eve", 5, 1115, 1, "buy"),
]

# Odd rows: a repeated delivery, null ids, padded and upper-case actions.
ODD_ROWS = [
    (1, 1, "2017-02-10 10:00:00", "ann", 1, 1111, 1, "search"),
    (20, 2, "2017-02-10 10:02:00", None, 6, 1116, 1, "search"),
    (21, 2, "2017-02-10 10:02:01", "fay", None, 1117, 1, "search"),
    (22, 2, "2017-02-10 10:02:02", "fay", 7, None, 1, "search"),
    (23, 2, "2017-02-10 10:02:03", "fay", 7, 1118, None, "buy"),
    (24, 2, "2017-02-10 10:02:04", "fay", 7, 1119, 1, " search"),
    (25, 2, "2017-02-10 10:02:05", "fay", 7, 1119, 1, "BUY"),
    (26, 2, "2017-02-10 10:02:06", "fay", 7, None, 1, "buy"),
]


def activity(spark: SparkSession, rows=None) -> DataFrame:
    rows = GOLDEN_LOG if rows is None else rows
    return spark.createDataFrame([(s, b, _t(t), n, u, p, c, a) for s, b, t, n, u, p, c, a in rows], ACTIVITY_SCHEMA)


def seqs(df: DataFrame) -> list[int]:
    return sorted(r.seq for r in df.select("seq").collect())
