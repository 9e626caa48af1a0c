"""Older log files.

Combined logs (``logs/...``) hold ``dd/MMM/yyyy:HH:mm:ss, userid, productid,
categoryid, action``; split logs (``split/searches_*`` and ``split/purchases_*``)
hold the first four fields, the file naming the action.  Fields are separated by
commas with white space around them ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retarget.schema import BUY, LEGACY_TIME_FORMAT, SEARCH

COMBINED_PREFIX = "logs/"
SEARCH_PREFIX = "split/searches_"
PURCHASE_PREFIX = "split/purchases_"
WHITE_SPACE = " \t\n\x0b\f\r"

LEGACY_COLUMNS = ["file_name", "line_no", "event_time", "user_id", "product_id", "category_id", "action"]


def parse_legacy_lines(lines: DataFrame) -> DataFrame:
    """Typed activity rows from legacy lines (``file_name``, ``line_no``, ``value``).

    A line is accepted when it has the field count its file requires, no empty
    field, a time in the legacy format and integer ids; the action is kept as
    written after trimming, or taken from a split file's name.
    """
    fields = F.transform(F.split(F.col("value"), ","), lambda f: F.btrim(f, F.lit(WHITE_SPACE)))
    combined = F.col("file_name").startswith(COMBINED_PREFIX)
    searches = F.col("file_name").startswith(SEARCH_PREFIX)
    purchases = F.col("file_name").startswith(PURCHASE_PREFIX)
    want = F.when(combined, F.lit(5)).when(searches | purchases, F.lit(4))
    parsed = lines.select(
        "file_name", "line_no", fields.alias("_f"), want.alias("_n")
    ).where((F.size("_f") == F.col("_n")) & ~F.exists("_f", lambda f: f == ""))
    typed = parsed.select(
        "file_name",
        "line_no",
        # An explicit zero offset makes the time UTC whatever the session time zone.
        F.try_to_timestamp(F.concat(F.get(F.col("_f"), 0), F.lit(" +0000")),
                           F.lit(LEGACY_TIME_FORMAT + " Z")).alias("event_time"),
        F.get(F.col("_f"), 1).try_cast("bigint").alias("user_id"),
        F.get(F.col("_f"), 2).try_cast("bigint").alias("product_id"),
        F.get(F.col("_f"), 3).try_cast("bigint").alias("category_id"),
        F.when(F.col("_n") == 5, F.get(F.col("_f"), 4))
        .when(F.col("file_name").startswith(SEARCH_PREFIX), F.lit(SEARCH))
        .otherwise(F.lit(BUY)).alias("action"),
    )
    return typed.where(
        F.col("event_time").isNotNull() & F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull() & F.col("category_id").isNotNull()
    )


def read_legacy_files(spark: SparkSession, root: str) -> DataFrame:
    """Legacy log files under ``root`` as (``file_name``, ``line_no``, ``value``),
    ``file_name`` being the path below ``root``.

    Files are read as splittable text.  A task reads each split's lines in order,
    so a line's number is its position within its split plus the lines of the
    file's earlier splits: a running sum over one small row per split.
    """
    below_root = r"^.*?" + re.escape(root.rstrip("/").split(":", 1)[-1].lstrip("/")) + "/"
    lines = spark.read.text(root, recursiveFileLookup=True).select(
        F.regexp_replace(F.col("_metadata.file_path"), below_root, "").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    splits = lines.groupBy("file_name", "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "_split", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return lines.join(offsets, ["file_name", "_split"]).select(
        "file_name",
        (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("bigint").alias("line_no"),
        "value",
    )


def read_legacy_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed activity rows of the legacy log files under ``root``."""
    return parse_legacy_lines(read_legacy_files(spark, root))


def combine_split_logs(search_log: DataFrame, purchase_log: DataFrame) -> DataFrame:
    """One log from separate search and purchase logs of typed rows without an
    action column."""
    return search_log.withColumn("action", F.lit(SEARCH)).unionByName(
        purchase_log.withColumn("action", F.lit(BUY))
    )
