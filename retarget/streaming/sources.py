"""Streaming sources of raw activity messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "msg_offset bigint, msg_partition int, msg_key string, msg_time timestamp, value string"


def read_activity_stream(spark: SparkSession, source: str, path: str | None = None,
                         **options) -> DataFrame:
    """Subscribe to the activity topic and return its messages as
    (``msg_offset``, ``msg_partition``, ``msg_key``, ``msg_time``, ``value``).

    ``source`` is ``kafka`` (options such as ``kafka.bootstrap.servers`` and
    ``subscribe``; needs the Kafka connector), ``parquet`` (a folder of message
    files in that schema) or ``text`` (a folder of raw lines).
    """
    if source == "kafka":
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("msg_partition"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("timestamp").alias("msg_time"),
            F.col("value").cast("string").alias("value"),
        )
    if source == "parquet":
        return spark.readStream.schema(MESSAGE_SCHEMA).options(**options).parquet(path)
    if source == "text":
        return spark.readStream.options(**options).text(path)
    raise ValueError(f"unknown stream source {source!r}")


def read_activity_rows_stream(spark: SparkSession, path: str, schema: str, **options) -> DataFrame:
    """A stream of typed activity rows from a folder of Parquet files, such as an
    archive replayed one file per micro-batch (``maxFilesPerTrigger=1``)."""
    return spark.readStream.schema(schema).options(**options).parquet(path)
