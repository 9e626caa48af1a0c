"""Streaming ingest: typed events with a quarantine, and a de-duplicated event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retarget.schema import LINE_FIELDS
from retarget.sources.messages import parsed_messages
from retarget.streaming.sinks import write_batch

EVENT_COLUMNS = ["msg_offset"] + LINE_FIELDS


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append", fn=None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "1 second"}))
    if fn is not None:
        writer = writer.foreachBatch(fn)
    return writer.start()


def ingest_messages(messages: DataFrame, events_path: str, quarantine_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Parse the topic into typed events and quarantine the rest.

    Each micro-batch is parsed once (persisted for its two writes); accepted
    events go to ``events_path`` and rejected messages, with their offset and
    value, to ``quarantine_path``.  Each message lands in exactly one of them.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_messages(batch).persist()
        try:
            write_batch(parsed.where("accepted").select(*EVENT_COLUMNS), events_path, batch_id)
            write_batch(parsed.where(~F.col("accepted")).select(*batch.columns), quarantine_path, batch_id)
        finally:
            parsed.unpersist()
    return _start(messages, checkpoint, trigger, fn=write)


def quarantine_messages(messages: DataFrame, path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Set rejected messages aside (offset, partition, key, time and value) with the
    exactly-once file sink; a companion to jobs that keep only accepted events."""
    rejects = parsed_messages(messages).where(~F.col("accepted")).select(*messages.columns)
    return (rejects.writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def read_ingested(spark: SparkSession, events_path: str) -> DataFrame:
    return spark.read.parquet(events_path).select(*EVENT_COLUMNS)


def distinct_events(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """An event feed in which each accepted message value appears once, taken from
    its first delivery (smallest offset).

    A streaming aggregation keyed by the value keeps the first delivery in the
    state store.  A micro-batch writes a value only when it brought its first delivery: when the
    value is new, or came with a smaller offset than before.  Equal offsets are ordered by partition.
    The state holds one small row per distinct value, spread over the state partitions.
    """
    # The time of the micro-batch tells whether it brought the first delivery.
    parsed = parsed_messages(messages).where("accepted").withColumn("_seen", F.current_timestamp())
    first = F.struct("msg_offset", "msg_partition", *LINE_FIELDS, "_seen")
    firsts = parsed.groupBy("value").agg(F.min(first).alias("_first"), F.max("_seen").alias("_last_seen"))

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first._seen") == F.col("_last_seen"))
        write_batch(new.select("value", "_first.*").drop("_seen"), path, batch_id)
    return _start(firsts, checkpoint, trigger, mode="update", fn=write)


def read_distinct_events(spark: SparkSession, path: str) -> DataFrame:
    changes = spark.read.parquet(path)
    firsts = changes.groupBy("value").agg(F.min(F.struct(*EVENT_COLUMNS)).alias("_first"))
    return firsts.select("_first.*")
