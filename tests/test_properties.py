"""Properties of the sinks, the live streaming rule and the CSV format."""

from __future__ import annotations

import datetime as dt
import os
import random
import string

from pyspark.sql import functions as F

from retarget.operators import stored, targeting
from retarget.operators.counts import popular_products, purchase_counts
from retarget.operators.visits import next_searched_products
from retarget.schema import ACTIVITY_LINE_SCHEMA, SEARCH_KEY, STORED_COLUMNS
from retarget.sources.activity import CSV_OPTIONS
from retarget.sources.messages import encode_messages
from tests.conftest import data_dir
from tests.golden import GOLDEN_LOG, ODD_ROWS, activity


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_live_rule_on_one_batch_is_the_core_rule(spark):
    log = activity(spark, GOLDEN_LOG + ODD_ROWS).where("batch_id = 1")
    live = stored.batch_local_targets(log)
    core = targeting.unconverted_searches_deduped(log).select(*live.columns)
    assert _rows(live) == _rows(core)


def test_lookups_use_window_group_limits(spark):
    root = data_dir("sf0.001")
    table = spark.read.parquet(f"{root}/stored_searches.parquet")
    log = spark.read.parquet(f"{root}/activity.parquet")
    for df in (stored.recent_stored_by_key(table, 3), stored.recent_stored_by_user(table, 4),
               popular_products(purchase_counts(log), 4)):
        assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_random_names_survive_encoding(spark):
    # Made-up user names drawn from characters that need quoting.
    rnd = random.Random(11)
    alphabet = string.ascii_letters + string.digits + ' ,"\t;é'
    names = ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 12))) for _ in range(300)]
    rows = [(i, i, "2026-03-01 00:00:00", n, i, 1110 + i, 1, "search") for i, n in enumerate(names)]
    events = activity(spark, rows)
    opts = {k: v for k, v in CSV_OPTIONS.items() if k != "header"}
    back = encode_messages(events).select("seq", F.from_csv("value", ACTIVITY_LINE_SCHEMA.simpleString(), opts)
                                          .alias("p")).select("seq", "p.username")
    got = {r.seq: r.username for r in back.collect()}
    assert got == {i: (n if n != "" else None) for i, n in enumerate(names)}


def test_compaction_keeps_the_resolved_table(spark, scratch_dir):
    from retarget.plans.maintenance import compact_job
    path = os.path.join(scratch_dir, "per-batch")
    log = activity(spark)
    for b in (1, 2):
        stored.batch_local_targets(log.where(f"batch_id = {b}")).write.parquet(f"{path}/batch_id={b}")
    resolved = _rows(targeting.latest_per_key(spark.read.parquet(path), SEARCH_KEY, ("batch_id",)).drop("batch_id"))
    snapshot = compact_job(spark.read.parquet(path), os.path.join(scratch_dir, "compacted"))
    assert _rows(spark.read.parquet(snapshot).drop("batch_id")) == resolved


def test_every_refresh_version_matches_step_by_step(spark, scratch_dir):
    from retarget.plans.incremental import refresh_by_batch, version_path
    # Made-up events over four batches: purchases before, within and after searches.
    extra = [
        (30, 3, "2017-02-10 10:02:00", "ann", 1, 1115, 1, "search"),
        (31, 3, "2017-02-10 10:02:00", "ann", 1, 1116, 1, "search"),
        (32, 3, "2017-02-10 10:00:05", "bob", 2, 2229, 2, "search"),
        (33, 4, "2017-02-10 10:03:00", "bob", 2, 2223, 2, "buy"),
        (34, 4, "2017-02-10 10:03:01", "cyd", 3, 1114, 1, "search"),
    ]
    log = activity(spark, GOLDEN_LOG + ODD_ROWS + extra)
    base = spark.createDataFrame(
        [(1, 1, dt.datetime(2017, 2, 9, 9, 0), 1119, "ann", 1),
         (2, 2, dt.datetime(2017, 2, 9, 9, 0), 2220, None, 1),
         (3, 1, dt.datetime(2017, 2, 10, 10, 1, 1), 1113, "cyd", 1)],
        "user_id long, category_id long, event_time timestamp, product_id long, username string, batch_id int")
    out = os.path.join(scratch_dir, "versions")
    refresh_by_batch(spark, base, log, out)
    table = stored.current_rows(base).drop("batch_id")
    for b in (1, 2, 3, 4):
        table = stored.refresh_with_batch(table, log.where(f"batch_id = {b}"))
        assert _rows(spark.read.parquet(version_path(out, b))) == _rows(table), b


def test_refresh_keeps_rows_without_a_category_and_writes_empty_versions(spark, scratch_dir):
    from retarget.plans.incremental import refresh_by_batch, version_path
    # Made-up events: a search delivered twice, one that its own batch suppresses, a purchase without a category.
    log = activity(spark, [
        (1, 1, "2017-02-10 10:00:00", "ann", 1, 1111, 1, "search"),
        (1, 1, "2017-02-10 10:00:00", "ann", 1, 1111, 1, "search"),
        (2, 2, "2017-02-10 10:00:00", "ann", 1, 1112, 1, "search"),
        (3, 2, "2017-02-10 10:00:09", "ann", 1, 1112, 1, "buy"),
        (4, 2, "2017-02-10 10:00:09", "bob", 2, 1112, None, "buy"),
    ])
    columns = "user_id long, category_id long, event_time timestamp, product_id long, username string, batch_id int"
    for name, rows in (("with", [(2, None, dt.datetime(2017, 2, 9), 1119, None, 1)] * 2), ("without", [])):
        out = os.path.join(scratch_dir, f"{name}-category")
        refresh_by_batch(spark, spark.createDataFrame(rows, columns), log, out)
        first, last = (spark.read.parquet(version_path(out, b)) for b in (1, 2))
        assert sorted(r.product_id for r in first.collect()) == [1111] + [1119] * bool(rows)
        assert [r.product_id for r in last.collect()] == [1119] * bool(rows)
        assert last.columns == STORED_COLUMNS


def test_next_searches_go_on_after_midnight_and_count_copies_once(spark):
    # Made-up events: the search of 1112 is delivered twice, the last before midnight three times; one has no category.
    late = (3, 1, "2017-02-10 23:59:59", "ann", 1, 1113, 1, "search")
    log = activity(spark, [
        (1, 1, "2017-02-10 10:00:00", "ann", 1, 1111, 1, "search"),
        *[(2, 1, "2017-02-10 10:00:00", "ann", 1, 1112, 1, "search")] * 2,
        *[late] * 3,
        (4, 1, "2017-02-11 00:00:01", "ann", 1, 1111, 1, "search"),
        (5, 1, "2017-02-14 09:00:00", "ann", 1, 1111, 1, "search"),
        (6, 1, "2017-02-14 09:00:00", "ann", 1, 1112, 1, "search"),
        (7, 1, "2017-02-14 09:00:01", "ann", 1, 1113, None, "search"),
    ])
    assert _rows(next_searched_products(log)) == [(1111, 1, 1112, 2), (1112, 1, 1113, 1), (1113, 1, 1111, 1)]
