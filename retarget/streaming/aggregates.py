"""Streaming aggregates: purchase counts, best sellers and persistent searchers.

Redeliveries (a message value seen before) are dropped with a streaming
de-duplication on the value, restricted to the events each job counts, so the
state holds only those values.  Without a bound on how late a redelivery can come
the de-duplication state keeps every value; with ``redelivery_window`` (such as
``"2 days"``) it keeps values only that long after their broker time.  Aggregates
run in update mode and each micro-batch writes the keys it changed to a change
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retarget.operators.targeting import top_k
from retarget.schema import BUY, KEY, SEARCH
from retarget.sources.messages import parsed_messages
from retarget.streaming.ingest import _start
from retarget.sources.paths import path_exists
from retarget.streaming.sinks import BATCH_COLUMN, newest_changes, read_changes, write_batch, write_change

COUNT_KEY = ["category_id", "product_id"]


def first_deliveries(events: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    """Drop messages whose value was seen before."""
    if redelivery_window:
        return events.withWatermark("msg_time", redelivery_window).dropDuplicatesWithinWatermark(["value"])
    return events.dropDuplicates(["value"])


def _accepted(messages: DataFrame, actions, redelivery_window: str | None = None) -> DataFrame:
    events = parsed_messages(messages).where(F.col("accepted") & F.col("action").isin(*actions))
    return first_deliveries(events, redelivery_window)


def _stream_counts(messages: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    buys = _accepted(messages, [BUY], redelivery_window)
    return buys.groupBy("category_id", "product_id").agg(F.count(F.lit(1)).alias("purchase_count"))


def stream_purchase_counts(messages: DataFrame, changes_path: str, checkpoint: str,
                           trigger: dict | None = None, redelivery_window: str | None = None) -> StreamingQuery:
    """Keep purchase counts per category and product current; every micro-batch
    writes the counts it changed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_change(batch, changes_path, batch_id, newest_changes(COUNT_KEY))
    return _start(_stream_counts(messages, redelivery_window), checkpoint, trigger, mode="update", fn=write)


def read_purchase_counts(spark: SparkSession, changes_path: str) -> DataFrame:
    return read_changes(spark, changes_path, COUNT_KEY).select(
        "category_id", "product_id", "purchase_count"
    )


def _previous_top(spark: SparkSession, top_path: str, batch_id: int) -> DataFrame | None:
    """The best-seller version written before ``batch_id``: normally the previous
    micro-batch's, read directly; otherwise the latest earlier one."""
    if not path_exists(spark, top_path):
        return None
    previous = f"{top_path}/{BATCH_COLUMN}={batch_id - 1}"
    if batch_id > 0 and path_exists(spark, previous):
        return spark.read.parquet(previous)
    versions = spark.read.parquet(top_path).where(F.col(BATCH_COLUMN) < batch_id)
    last = versions.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return None
    return versions.where(F.col(BATCH_COLUMN) == last).drop(BATCH_COLUMN)


def stream_popular_products(messages: DataFrame, top_path: str, checkpoint: str, k: int = 4,
                            trigger: dict | None = None, redelivery_window: str | None = None) -> StreamingQuery:
    """Keep each category's ``k`` best sellers current.

    Counts only grow, so a product outside the previous top ``k`` can enter only
    if its count changed: the new top ``k`` is the top ``k`` of the previous one
    and the counts changed in this micro-batch.  Each micro-batch therefore reads
    a bounded table (``k`` rows per category) and writes the next version.
    """
    spark = messages.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("category_id", "product_id", "purchase_count")
        previous = _previous_top(spark, top_path, batch_id)
        if previous is not None:
            kept = previous.select("category_id", "product_id", "purchase_count").join(
                changed, ["category_id", "product_id"], "left_anti")
            changed = kept.unionByName(changed)
        top = top_k(changed, ["category_id"], [F.col("purchase_count").desc(), F.col("product_id").asc()], k)
        write_batch(top.select("category_id", "rank", "product_id", "purchase_count"), top_path, batch_id)
    return _start(_stream_counts(messages, redelivery_window), checkpoint, trigger, mode="update", fn=write)


def read_popular_products(spark: SparkSession, top_path: str) -> DataFrame:
    versions = spark.read.parquet(top_path)
    last = versions.agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return versions.join(last, BATCH_COLUMN, "left_semi").select(
        "category_id", "rank", "product_id", "purchase_count"
    )


def stream_persistent_searchers(messages: DataFrame, changes_path: str, checkpoint: str,
                                trigger: dict | None = None, redelivery_window: str | None = None) -> StreamingQuery:
    """Keep per key its search count and whether it bought; every micro-batch
    writes the keys it changed."""
    events = _accepted(messages, [SEARCH, BUY], redelivery_window)
    per_key = events.groupBy(*KEY).agg(
        F.count_if(F.col("action") == SEARCH).alias("search_count"),
        F.max(F.col("action") == BUY).alias("bought"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_change(batch, changes_path, batch_id, newest_changes(KEY))
    return _start(per_key, checkpoint, trigger, mode="update", fn=write)


def read_persistent_searchers(spark: SparkSession, changes_path: str, min_searches: int = 3) -> DataFrame:
    """Keys with no purchase and at least ``min_searches`` searches; a later
    purchase removes the key."""
    latest = read_changes(spark, changes_path, KEY)
    return latest.where(~F.col("bought") & (F.col("search_count") >= min_searches)).select(
        *KEY, F.col("search_count").cast("bigint")
    )
