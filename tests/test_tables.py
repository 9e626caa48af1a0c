"""Versioned tables, change tables and pending blocks: what each write touches, and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from retarget.operators.stored import batch_local_targets, current_rows, preview_searches, refresh_with_batch
from retarget.plans.incremental import last_version, refresh_from_pending
from retarget.schema import STORED_COLUMNS
from retarget.sources.messages import encode_messages
from retarget.sources.paths import folder_names
from retarget.sources.tables import delete_keys, read_table, table_versions, upsert_table
from retarget.streaming import aggregates, sinks, targets
from tests.golden import GOLDEN_LOG, activity


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def table(spark, ids, value):
    return spark.createDataFrame([(i, value) for i in ids], "id long, value string")


def test_an_upsert_writes_only_the_buckets_it_touches(spark, scratch_dir):
    path = os.path.join(scratch_dir, "buckets")
    assert len(upsert_table(table(spark, range(100), "old"), path, ["id"], 1, buckets=8)) == 8
    touched = upsert_table(table(spark, [5, 500], "new"), path, ["id"], 4)
    assert 1 <= len(touched) <= 2
    folders = {v: {r.bucket: r.folder for r in spark.read.parquet(f"{path}/versions/batch_id={v}").collect()} for v in (1, 4)}
    assert [b for b in range(8) if folders[1][b] != folders[4][b]] == touched
    wanted = {i: "old" for i in range(100)} | {5: "new", 500: "new"}
    assert rows(read_table(spark, path)) == sorted(wanted.items(), key=str)
    assert rows(read_table(spark, path, 1)) == sorted(((i, "old") for i in range(100)), key=str)
    assert upsert_table(table(spark, [], "none"), path, ["id"], 5) == []
    assert table_versions(spark, path) == [1, 4, 5] and read_table(spark, path).count() == 101


def test_a_used_batch_id_is_an_error(spark, scratch_dir):
    path = os.path.join(scratch_dir, "used-batch")
    upsert_table(table(spark, [1], "first"), path, ["id"], 2)
    for batch in (1, 2):
        with pytest.raises(FileExistsError):
            upsert_table(table(spark, [2], "second"), path, ["id"], batch)
    assert rows(read_table(spark, path)) == [(1, "first")]


def test_a_table_may_start_empty(spark, scratch_dir):
    path = os.path.join(scratch_dir, "empty-table")
    upsert_table(table(spark, [], ""), path, ["id"], 0)
    assert rows(read_table(spark, path)) == []
    upsert_table(table(spark, [3], "x"), path, ["id"], 1)
    assert rows(read_table(spark, path)) == [(3, "x")]


def _replay(spark, log, folder, start, parts=7):
    """Run a stream over ``log`` in ``parts`` micro-batches, stopping and restarting halfway."""
    messages = encode_messages(log).select(
        F.col("seq").alias("msg_offset"), F.lit(0).alias("msg_partition"), F.lit(None).cast("string").alias("msg_key"),
        F.timestamp_seconds("seq").alias("msg_time"), "value")
    source = os.path.join(folder, "source")
    for part in range(parts):
        messages.where(F.col("msg_offset") % parts == part).coalesce(1).write.mode("append").parquet(source)
        if part in (parts // 2, parts - 1):
            stream = spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", 1).parquet(source)
            start(stream, os.path.join(folder, "out"), os.path.join(folder, "checkpoint")).awaitTermination()
    return os.path.join(folder, "out")


def test_folding_changes_no_answer(spark, scratch_dir, monkeypatch):
    jobs = [(lambda *a: targets.stream_targets(*a, trigger={"availableNow": True}), targets.read_stream_targets),
            (lambda *a: targets.stream_unconverted_messages(*a, trigger={"availableNow": True}), targets.read_search_table),
            (lambda *a: aggregates.stream_purchase_counts(*a, trigger={"availableNow": True}), aggregates.read_purchase_counts)]
    for k, (start, read) in enumerate(jobs):
        answers = []
        for every in (2, 1000):
            monkeypatch.setattr(sinks, "BATCHES_IN_ERA", every)
            out = _replay(spark, activity(spark, GOLDEN_LOG), os.path.join(scratch_dir, f"fold-{k}-{every}"), start)
            answers.append(rows(read(spark, out)))
            folded = folder_names(spark, f"{out}/folded")
            assert bool(folded) == (every == 2)
        # What the last fold holds is not read again from its eras.
        assert answers[0] == answers[1] != []


def test_pending_blocks_count_once_even_when_cleared(spark, scratch_dir):
    log = activity(spark, GOLDEN_LOG)
    batches = [r[0] for r in log.select("batch_id").distinct().orderBy("batch_id").collect()]
    assert len(batches) > 1
    stored = batch_local_targets(log.where(F.col("batch_id") == batches[-1])).withColumn("event_time", F.expr("event_time - interval 9 days"))
    out, wanted = os.path.join(scratch_dir, "refreshed"), stored
    for run, batch in enumerate(batches):
        # Every run has a new pending folder, as if the one before had been emptied.
        pending = os.path.join(scratch_dir, f"pending-{run}")
        block = log.where(F.col("batch_id") == batch)
        lines = encode_messages(block).select("value").unionByName(spark.createDataFrame([("not a line",)], "value string"))
        lines.write.text(f"{pending}/batch_id={batch}")
        wanted = refresh_with_batch(wanted, block)
        for _ in range(2):
            path = refresh_from_pending(spark, stored, pending, out)
            assert last_version(spark, out) == batch
            assert rows(spark.read.parquet(path).select(*STORED_COLUMNS)) == rows(wanted.select(*STORED_COLUMNS))
    assert spark.read.text([f"{out}/rejects/{name}" for name in folder_names(spark, f"{out}/rejects")]).count() == len(batches)


def test_a_deletion_writes_only_its_keys(spark, scratch_dir):
    path = os.path.join(scratch_dir, "deleted-keys")
    upsert_table(table(spark, range(40), "old"), path, ["id"], 1, buckets=4)
    folders = folder_names(spark, f"{path}/data")
    delete_keys(spark.createDataFrame([(3,), (3,), (7,), (99,), (None,)], "id long"), path, 2)
    assert folder_names(spark, f"{path}/data") == folders
    assert spark.read.parquet(f"{path}/deleted").count() == 3
    upsert_table(table(spark, [7], "back"), path, ["id"], 3)
    upsert_table(table(spark, range(100, 140), "more"), path, ["id"], 4)
    wanted = {i: "old" for i in range(40) if i != 3} | {7: "back"} | {i: "more" for i in range(100, 140)}
    assert rows(read_table(spark, path)) == sorted(wanted.items(), key=str)
    assert read_table(spark, path, 1).count() == 40 and read_table(spark, path, 2).count() == 38


def _rows_scanned(df) -> int:
    """How many rows the file scan of a query gave out."""
    plan = df._jdf.queryExecution().executedPlan()
    df._jdf.queryExecution().toRdd().count()
    while plan.children().size():
        plan = plan.children().head()
    return plan.metrics().apply("numOutputRows").value()


def test_lookups_skip_row_groups_without_the_user(spark, scratch_dir):
    even = spark.range(0, 40_000, 2).select(F.col("id").alias("user_id"), F.lit("x").alias("value"))
    scanned = {}
    for index in ((), ("user_id",)):
        path = os.path.join(scratch_dir, f"index-{len(index)}")
        upsert_table(even, path, ["user_id"], 1, buckets=2, index=index)
        scanned[index] = _rows_scanned(read_table(spark, path).where("user_id = 20001"))
        assert read_table(spark, path).where("user_id = 20002").count() == 1
    assert scanned[("user_id",)] == 0 < scanned[()]


def test_preview_resolves_only_the_first_keys(spark):
    made = spark.range(3000).select(
        (F.col("id") % 40).alias("user_id"), (F.col("id") % 3).alias("category_id"), F.timestamp_seconds(F.col("id") % 7).alias("event_time"),
        F.col("id").alias("product_id"), F.lit(None).cast("string").alias("username"), F.lit(1).alias("batch_id"))
    for n in (1, 5, 50, 5000):
        wanted = current_rows(made).select(*STORED_COLUMNS).orderBy("user_id", "category_id", F.desc("event_time")).limit(n)
        assert list(map(tuple, preview_searches(made, n).collect())) == list(map(tuple, wanted.collect()))
    assert preview_searches(made.where("false")).collect() == []
