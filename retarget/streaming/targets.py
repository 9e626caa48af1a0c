"""Streaming retargeting.

``stream_unconverted`` is the live rule as deployed: each micro-batch filters its
searches against its own purchases only and upserts the survivors.

``stream_targets`` keeps the stated behaviour across batches: a purchase in any
batch withdraws the key for good, and each remaining key keeps its newest ``k``
searches.  Late events need no watermark, and the answer does not depend on how messages
are batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retarget.operators.stored import batch_local_targets
from retarget.operators.targeting import converted_key_set, top_k_collapsed, valid_searches
from retarget.schema import KEY, SEARCH_KEY, STORED_COLUMNS
from retarget.sources.messages import parsed_messages
from retarget.streaming.ingest import _start
from retarget.streaming.sinks import BATCH_COLUMN, newest_changes, read_change_rows, read_changes, write_change


# Topics have fewer partitions than 2 to this.
PARTITION_BITS = 20


def stream_unconverted(rows: DataFrame, table_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Apply the batch-local rule to every micro-batch of typed activity rows and
    upsert the result into the search table, one write batch per micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            write_change(batch_local_targets(rows), table_path, batch_id, newest_changes(SEARCH_KEY))
        finally:
            rows.unpersist()
    return _start(rows, checkpoint, trigger, fn=write)


def stream_unconverted_messages(messages: DataFrame, table_path: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """The live streaming job as built: parse each micro-batch of messages (the
    message offset orders arrivals) and apply ``stream_unconverted``."""
    return stream_unconverted(_activity_rows(messages), table_path, checkpoint, trigger)


def _activity_rows(messages: DataFrame) -> DataFrame:
    """Accepted messages as typed activity rows.  Their positions are ordered by offset, then by
    partition, as offsets count within a partition only."""
    position = F.shiftleft("msg_offset", PARTITION_BITS).bitwiseOR(F.coalesce("msg_partition", F.lit(0)))
    return parsed_messages(messages).where("accepted").select(
        position.alias("seq"), "event_time", "username", "user_id", "product_id", "category_id", "action"
    )


def read_search_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The search table after all upserts: the latest write of each key and second."""
    return read_changes(spark, table_path, SEARCH_KEY)


def _newest(searches: DataFrame, k: int) -> DataFrame:
    """Each key's ``k`` newest seconds, with the latest arrival of each."""
    return top_k_collapsed(searches, KEY, [F.col("event_time").desc()], k, SEARCH_KEY, [F.col("seq").desc()])


def stream_targets(messages: DataFrame, path: str, checkpoint: str, k: int = 3,
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep, across all micro-batches, the ``k`` newest searches of each key without
    a purchase.

    Messages are parsed (rejects are dropped here; ``ingest_messages`` keeps them).  Every
    micro-batch adds its own ``k`` newest searches of each key, and a row without a time
    for each key that bought.  No state is kept: ``read_stream_targets`` puts them together.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            newest = _newest(valid_searches(rows), k).select(*STORED_COLUMNS, "seq")
            write_change(newest.unionByName(converted_key_set(rows), allowMissingColumns=True), path, batch_id,
                         lambda changes: _open_targets(changes, k))
        finally:
            rows.unpersist()
    return _start(_activity_rows(messages), checkpoint, trigger, fn=write)


def _open_targets(changes: DataFrame, k: int) -> DataFrame:
    """Of all changes, each key's ``k`` newest searches if it has no purchase, and one row if it has."""
    bought = changes.where(F.col("event_time").isNull()).select(*KEY).distinct()
    newest = _newest(changes.where(F.col("event_time").isNotNull()), k).join(bought, KEY, "left_anti")
    return newest.select(*STORED_COLUMNS, "seq").unionByName(bought, allowMissingColumns=True).withColumn(
        BATCH_COLUMN, F.lit(None).cast("int"))


def read_stream_targets(spark: SparkSession, path: str, k: int = 3) -> DataFrame:
    """The current targets: each key's ``k`` newest searches (no more than the stream
    keeps), without the keys that bought in any micro-batch."""
    changes = read_change_rows(spark, path)
    bought = changes.where(F.col("event_time").isNull()).select(*KEY).distinct()
    newest = _newest(changes.where(F.col("event_time").isNotNull()), k)
    return newest.join(bought, KEY, "left_anti").select(
        "user_id", "category_id", "rank", "event_time", "product_id", "username")
