"""Landing raw messages in text files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retarget.sources.paths import folder_bytes, folder_names, streaming_query, write_once
from retarget.streaming.ingest import _start
from retarget.streaming.sinks import BATCH_COLUMN, write_batch

# Target size of an archive file.
TARGET_FILE_BYTES = 20 * 1000 * 1000
OPEN = f"{BATCH_COLUMN}="


def _sized(lines: DataFrame, file_bytes: int) -> DataFrame:
    """Spread a micro-batch over as many files as its size needs."""
    size = lines.agg(F.sum(F.octet_length("value") + F.lit(1))).first()[0] or 0
    return lines.repartition(max(1, math.ceil(size / file_bytes)))


def archive_stream(messages: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None,
                   file_bytes: int = TARGET_FILE_BYTES) -> StreamingQuery:
    """Land every message value, unchanged, as a line of text files of about ``file_bytes`` in
    ``folder``/closed, however short the micro-batches are.

    Nothing is parsed or filtered, so empty and malformed values are archived too,
    and a redelivered message gives a second line.  Each micro-batch is written to a part of its own
    in ``folder``/open.  Once the parts since the last closed file hold ``file_bytes``, they are
    closed: written together.  ``close_archive`` closes what is left when the stream has stopped, and
    ``read_archive_stream`` reads all lines at any time."""
    spark, waiting = messages.sparkSession, []

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("value"), f"{folder}/open", batch_id, fmt="text")
        # After a restart the parts that earlier runs left open count too.
        parts = [f"{OPEN}{batch_id}"] if waiting else _open_parts(spark, folder)
        waiting.append(sum(folder_bytes(spark, f"{folder}/open/{part}") for part in parts))
        if sum(waiting) >= file_bytes:
            close_archive(spark, folder, file_bytes)
            waiting[:] = [0]
    return _start(messages, checkpoint, trigger, fn=write)


def _open_parts(spark: SparkSession, folder: str) -> list[str]:
    """The parts that no closed file holds yet."""
    closed = [int(name.partition("=")[2]) for name in folder_names(spark, f"{folder}/closed")]
    parts = sorted(int(name.partition("=")[2]) for name in folder_names(spark, f"{folder}/open"))
    return [f"{OPEN}{part}" for part in parts if part > max(closed, default=-1)]


def close_archive(spark: SparkSession, folder: str, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Write the open parts of an archive together, in files of about ``file_bytes``."""
    parts = _open_parts(spark, folder)
    if parts:
        size = sum(folder_bytes(spark, f"{folder}/open/{part}") for part in parts)
        lines = spark.read.text([f"{folder}/open/{part}" for part in parts])
        write_once(lines.repartition(max(1, round(size / file_bytes))), f"{folder}/closed/through={parts[-1].removeprefix(OPEN)}",
                   fmt="text", owner=streaming_query(spark))


def read_archive_stream(spark: SparkSession, folder: str) -> DataFrame:
    """All lines that ``archive_stream`` has landed, in closed files and in open parts."""
    paths = [f"{folder}/closed/{name}" for name in folder_names(spark, f"{folder}/closed")]
    return spark.read.text(paths + [f"{folder}/open/{part}" for part in _open_parts(spark, folder)])


def archive_with_increment(messages: DataFrame, history: str, pending: str, checkpoint: str,
                           trigger: dict | None = None, file_bytes: int = TARGET_FILE_BYTES) -> StreamingQuery:
    """Write each block of messages both to permanent ``history`` and to the
    ``pending`` folder that the next incremental batch run reads.

    Both writes of a block use the micro-batch id as block id and replace that
    block on replay, so a restart neither loses nor repeats lines in either folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("value").persist()
        try:
            sized = _sized(lines, file_bytes)
            write_batch(sized, history, batch_id, fmt="text")
            write_batch(sized, pending, batch_id, fmt="text")
        finally:
            lines.unpersist()
    return _start(messages, checkpoint, trigger, fn=write)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archived lines of a folder, one row per line (column ``value``)."""
    return spark.read.text(folder).select("value")
