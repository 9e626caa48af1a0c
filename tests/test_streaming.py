"""Streaming jobs: answers independent of batching, and restarts that neither
lose nor repeat messages."""

from __future__ import annotations

import os
import shutil
import time
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from retarget.streaming.sinks import write_batch
from retarget.operators import targeting
from retarget.sources.messages import encode_messages, parse_messages
from retarget.streaming import archive, ingest, targets
from retarget.streaming.sources import read_activity_stream
from tests.golden import GOLDEN_LOG, ODD_ROWS, activity

ALL_NOW = {"availableNow": True}


def _message_table(spark):
    """Made-up topic messages: the golden log and odd rows, a redelivery and junk."""
    encoded = encode_messages(activity(spark, GOLDEN_LOG + ODD_ROWS)).orderBy("seq")
    values = [r.value for r in encoded.collect()]
    values += [values[4], "", "2017-02-10 10:00:00,ann,1,1111,1", "noon,ann,1,1111,1,search"]
    return spark.createDataFrame(
        [(i, i % 4, None, None, v) for i, v in enumerate(values)],
        "msg_offset long, msg_partition int, msg_key string, msg_time timestamp, value string",
    )


def _write_files(df, folder, parts):
    """Write ``parts`` files of consecutive offsets with increasing modification times."""
    tmp = folder + "-tmp"
    df.repartitionByRange(parts, "msg_offset").sortWithinPartitions("msg_offset").write.parquet(tmp)
    names = sorted(n for n in os.listdir(tmp) if n.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    start = time.time() - 100
    paths = []
    for i, n in enumerate(names):
        dst = os.path.join(folder, n)
        shutil.copy(os.path.join(tmp, n), dst)
        os.utime(dst, (start + i, start + i))
        paths.append(dst)
    return paths


def _stage(folder, files):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy2(f, os.path.join(folder, os.path.basename(f)))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_targets_do_not_depend_on_batching(spark, scratch_dir):
    msgs = _message_table(spark)
    src = os.path.join(scratch_dir, "targets-src")
    _write_files(msgs, src, 6)
    results = []
    for i, per_trigger in enumerate((1, 100)):
        out, ck = os.path.join(scratch_dir, f"targets-{i}"), os.path.join(scratch_dir, f"targets-ck-{i}")
        stream = read_activity_stream(spark, "parquet", src, maxFilesPerTrigger=per_trigger)
        targets.stream_targets(stream, out, ck, 3, ALL_NOW).awaitTermination()
        results.append(_rows(targets.read_stream_targets(spark, out)))
    assert results[0] == results[1]
    events, _ = parse_messages(msgs)
    batch = targeting.recent_unconverted_searches(events.withColumnRenamed("msg_offset", "seq"), 3)
    assert results[0] == _rows(batch.drop("seq"))


def test_restart_neither_loses_nor_repeats(spark, scratch_dir):
    msgs = _message_table(spark)
    files = _write_files(msgs, os.path.join(scratch_dir, "restart-all"), 6)
    src = os.path.join(scratch_dir, "restart-src")
    events, quarantine = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "quarantine")
    lines = os.path.join(scratch_dir, "lines")
    ck_ingest, ck_archive = os.path.join(scratch_dir, "ck-ingest"), os.path.join(scratch_dir, "ck-archive")
    for part in (files[:3], files[3:]):
        _stage(src, part)
        stream = read_activity_stream(spark, "parquet", src, maxFilesPerTrigger=1)
        ingest.ingest_messages(stream, events, quarantine, ck_ingest, ALL_NOW).awaitTermination()
        stream = read_activity_stream(spark, "parquet", src, maxFilesPerTrigger=1)
        archive.archive_stream(stream, lines, ck_archive, ALL_NOW).awaitTermination()
    accepted, rejected = parse_messages(msgs)
    got = spark.read.parquet(events)
    assert sorted(r.msg_offset for r in got.collect()) == sorted(r.msg_offset for r in accepted.collect())
    assert sorted(r.msg_offset for r in spark.read.parquet(quarantine).collect()) == \
        sorted(r.msg_offset for r in rejected.collect())
    assert _rows(archive.read_archive_stream(spark, lines)) == _rows(msgs.select("value"))
    archive.close_archive(spark, lines)
    archive.close_archive(spark, lines)
    assert _rows(archive.read_archive_stream(spark, lines)) == _rows(msgs.select("value"))
    assert _rows(archive.read_archive(spark, f"{lines}/closed")) == _rows(msgs.select("value"))


def test_archive_files_span_micro_batches(spark, scratch_dir):
    """Made-up lines of 100 bytes in twelve micro-batches: files of about 2,000 bytes, over a restart."""
    source, out = os.path.join(scratch_dir, "spans-src"), os.path.join(scratch_dir, "spans")
    for part in range(12):
        spark.range(8).select(F.format_string("%099d", F.col("id") + 8 * part).alias("value")).coalesce(1).write.mode("append").parquet(source)
        if part in (4, 11):
            stream = spark.readStream.schema("value string").option("maxFilesPerTrigger", 1).parquet(source)
            archive.archive_stream(stream, out, out + "-ck", ALL_NOW, file_bytes=2000).awaitTermination()
    files = [os.path.getsize(os.path.join(base, n)) for base, _, names in os.walk(f"{out}/closed") for n in names if n.endswith(".txt")]
    assert len(files) == 4 and all(1600 <= size <= 2400 for size in files)
    assert _rows(archive.read_archive_stream(spark, out)) == Counter((f"{k:099d}",) for k in range(96))


def test_distinct_feed_writes_a_value_again_only_for_a_smaller_offset(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "again-src"), os.path.join(scratch_dir, "again")
    value = "2026-03-01 00:00:00,ann,1,1111,1,search"
    for part, (offset, partition) in enumerate([(5, 1), (9, 0), (5, 0), (7, 2), (2, 3)]):
        spark.createDataFrame([(offset, partition, None, None, value)],
                              "msg_offset long, msg_partition int, msg_key string, msg_time timestamp, value string").write.parquet(source, mode="append")
        stream = read_activity_stream(spark, "parquet", source)
        ingest.distinct_events(stream, out, out + "-ck", ALL_NOW).awaitTermination()
    written = spark.read.parquet(out).select("msg_offset", "msg_partition").collect()
    assert sorted(map(tuple, written)) == [(2, 3), (5, 0), (5, 1)]
    assert [r.msg_offset for r in ingest.read_distinct_events(spark, out).collect()] == [2]


def test_distinct_feed_keeps_first_delivery(spark, scratch_dir):
    msgs = _message_table(spark)
    src = os.path.join(scratch_dir, "distinct-src")
    _write_files(msgs, src, 5)
    out, ck = os.path.join(scratch_dir, "distinct"), os.path.join(scratch_dir, "distinct-ck")
    ingest.distinct_events(read_activity_stream(spark, "parquet", src, maxFilesPerTrigger=1), out, ck,
                           ALL_NOW).awaitTermination()
    got = ingest.read_distinct_events(spark, out)
    accepted, _ = parse_messages(msgs)
    firsts = accepted.join(msgs.select("msg_offset", "value"), "msg_offset").groupBy("value") \
        .agg(F.min("msg_offset").alias("msg_offset"))
    assert sorted(r.msg_offset for r in got.collect()) == sorted(r.msg_offset for r in firsts.collect())


def test_job_entry_point_runs_each_job(spark, scratch_dir):
    from retarget.plans.stream_jobs import start
    msgs = _message_table(spark)
    src = os.path.join(scratch_dir, "jobs-src")
    _write_files(msgs, src, 3)
    for job in ("ingest", "distinct", "archive", "increment", "live", "targets", "counts", "popular", "persistent"):
        stream = read_activity_stream(spark, "parquet", src, maxFilesPerTrigger=1)
        out = os.path.join(scratch_dir, f"job-{job}")
        query = start(job, stream, out, out + "-ck", ALL_NOW)
        query.awaitTermination()
        assert query.exception() is None
        assert os.listdir(out)


def test_quarantine_holds_exactly_the_rejects(spark, scratch_dir):
    msgs = _message_table(spark)
    src = os.path.join(scratch_dir, "rejects-src")
    _write_files(msgs, src, 3)
    out = os.path.join(scratch_dir, "rejects")
    q = ingest.quarantine_messages(read_activity_stream(spark, "parquet", src, maxFilesPerTrigger=1), out,
                                   out + "-ck", ALL_NOW)
    q.awaitTermination()
    _, rejected = parse_messages(msgs)
    assert sorted(r.msg_offset for r in spark.read.parquet(out).collect()) == \
        sorted(r.msg_offset for r in rejected.collect())


def test_a_new_checkpoint_over_old_output_is_an_error(spark, scratch_dir):
    source, out = os.path.join(scratch_dir, "owned-src"), os.path.join(scratch_dir, "owned-out")

    def run(checkpoint: str) -> None:
        stream = spark.readStream.schema("id long").parquet(source)
        stream.writeStream.foreachBatch(lambda df, n: write_batch(df, out, n)).trigger(availableNow=True).option(
            "checkpointLocation", os.path.join(scratch_dir, checkpoint)).start().awaitTermination()

    spark.range(3).write.parquet(source)
    run("owned-1")
    spark.range(3, 5).write.mode("append").parquet(source)
    run("owned-1")
    assert spark.read.parquet(out).count() == 5
    with pytest.raises(StreamingQueryException, match="another query"):
        run("owned-2")
    assert spark.read.parquet(out).count() == 5


def test_equal_offsets_of_two_partitions_are_two_events(spark, scratch_dir):
    """Of searches in one second the larger offset wins, then the larger partition."""
    source, out = os.path.join(scratch_dir, "positions-src"), os.path.join(scratch_dir, "positions")
    line = "2026-03-01 00:00:0{},ann,1,{},1,search"
    rows = [(5, 0, line.format(1, 1110)), (5, 2, line.format(1, 1112)), (5, 1, line.format(1, 1111)),
            (5, 3, line.format(2, 1113)), (6, 0, line.format(2, 1114))]
    spark.createDataFrame([(offset, part, None, None, v) for offset, part, v in rows],
                          "msg_offset long, msg_partition int, msg_key string, msg_time timestamp, value string").write.parquet(source)
    targets.stream_targets(read_activity_stream(spark, "parquet", source), out, out + "-ck", 3, ALL_NOW).awaitTermination()
    assert [r.product_id for r in targets.read_stream_targets(spark, out).orderBy("rank").collect()] == [1114, 1112]
