"""Parsing and writing the log formats."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from retarget.sources.activity import CSV_OPTIONS, export_lines, read_activity_csv, write_activity_csv
from retarget.sources.legacy import parse_legacy_lines, read_legacy_files
from retarget.sources.messages import encode_messages, parse_messages
from retarget.schema import ACTIVITY_LINE_SCHEMA

# Made-up message values: two good ones, then one failure of each kind.
MESSAGES = [
    "2017-02-10 10:00:00,ann,1,1111,1,search",
    '2017-02-10 10:00:00,"a,b",1,1111,1,search',
    "2017-02-10 10:00:00,ann,1,1111,1",
    "2017-02-10 10:00:00,ann,1,1111,1,search,x",
    "2017-02-10 10:00:00,ann,abc,1111,1,search",
    "noon,ann,1,1111,1,search",
    "2017-02-10 10:00:00,ann,,1111,1,search",
    "",
    "10/Feb/2017:10:00:00,ann,1,1111,1,search",
    "2017-02-10 10:00:00,ann, 1,1111,1,search",
]


def test_messages_are_accepted_or_rejected_once(spark):
    msgs = spark.createDataFrame(list(enumerate(MESSAGES)), "msg_offset long, value string")
    events, rejects = parse_messages(msgs)
    assert sorted(r.msg_offset for r in events.collect()) == [0, 1]
    assert sorted(r.msg_offset for r in rejects.collect()) == list(range(2, len(MESSAGES)))
    assert {r.username for r in events.collect()} == {"ann", "a,b"}


def _odd_events(spark):
    # Made-up events with values that need quoting, and nulls.
    rows = [
        (1, dt.datetime(2026, 3, 1, 0, 0, 1), " padded ", 7, 1110, 1, "search"),
        (2, dt.datetime(2026, 3, 1, 0, 0, 2), 'say "hi", bye', 8, 2221, 2, "buy"),
        (3, dt.datetime(2026, 3, 1, 0, 0, 3), None, None, 3331, None, "BUY"),
        (4, dt.datetime(2026, 3, 1, 0, 0, 4), "plain", 9, None, 4, None),
        (4, dt.datetime(2026, 3, 1, 0, 0, 4), "plain", 9, None, 4, None),
    ]
    return spark.createDataFrame(rows, "seq long, event_time timestamp, username string, user_id long, "
                                       "product_id long, category_id long, action string")


def test_export_round_trip(spark, scratch_dir):
    events = _odd_events(spark)
    path = write_activity_csv(events, os.path.join(scratch_dir, "export"))
    back = read_activity_csv(spark, path)
    cols = ["event_time", "username", "user_id", "product_id", "category_id", "action"]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, events.select(*cols).collect()), key=str)
    lines = {r.line for r in export_lines(events).collect()}
    assert '2026-03-01 00:00:01," padded ",7,1110,1,search' in lines
    assert '2026-03-01 00:00:02,"say ""hi"", bye",8,2221,2,buy' in lines
    assert "2026-03-01 00:00:03,,,3331,,BUY" in lines


def test_encoded_messages_parse_back(spark):
    events = _odd_events(spark)
    encoded = encode_messages(events)
    assert encoded.count() == 4 and encoded.where(F.col("msg_key").isNotNull()).count() == 0
    parsed = encoded.select("seq", F.from_csv("value", ACTIVITY_LINE_SCHEMA.simpleString(),
                                              {k: v for k, v in CSV_OPTIONS.items() if k != "header"}).alias("p"))
    got = {r.seq: tuple(r.p) for r in parsed.collect()}
    want = {r.seq: tuple(r[1:]) for r in events.distinct().collect()}
    assert got == want


def test_legacy_lines(spark, scratch_dir):
    # Made-up lines of the older log files.
    rows = [
        ("logs/activity_1.log", 1, "03/Mar/2017:08:00:00, 7, 1110, 1, buy"),
        ("logs/activity_1.log", 2, "03/Mar/2017:08:00:01,7,4410,4, search "),
        ("logs/activity_1.log", 3, "03/Mar/2017:08:00:02, 7, 4410"),
        ("logs/activity_1.log", 4, ""),
        ("split/searches_1.txt", 1, "03/Mar/2017:08:00:00, 8, 4411, 4 "),
        ("split/purchases_1.txt", 1, "03/Mar/2017:08:00:00, 9, 4412, 4 "),
        ("split/purchases_1.txt", 2, "03/Mar/2017:08:00:00, x, 4412, 4 "),
        ("other/notes.txt", 1, "03/Mar/2017:08:00:00, 9, 4412, 4, buy"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string")
    got = {(r.file_name, r.line_no): (r.user_id, r.product_id, r.category_id, r.action)
           for r in parse_legacy_lines(lines).collect()}
    assert got == {
        ("logs/activity_1.log", 1): (7, 1110, 1, "buy"),
        ("logs/activity_1.log", 2): (7, 4410, 4, "search"),
        ("split/searches_1.txt", 1): (8, 4411, 4, "search"),
        ("split/purchases_1.txt", 1): (9, 4412, 4, "buy"),
    }
    root = os.path.join(scratch_dir, "legacy")
    for name, group in (("logs/activity_1.log", rows[:4]), ("split/searches_1.txt", rows[4:5])):
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w") as f:
            f.write("\n".join(r[2] for r in group) + "\n")
    read = {(r.file_name, r.line_no): r.value for r in read_legacy_files(spark, root).collect()}
    assert read[("logs/activity_1.log", 2)] == rows[1][2] and read[("split/searches_1.txt", 1)] == rows[4][2]
    assert len(read) == 5


def test_conform_untyped_columns(spark):
    # Made-up untyped rows in both time formats, with a bad id and an extra column.
    raw = spark.createDataFrame([
        ("2017-02-10 10:00:00", "ann", "1", "1111", "1", "search", "x"),
        ("03/Mar/2017:08:00:00", None, "2", "abc", "1", "buy", None),
        ("noon", "bob", "3", "2222", "2", "search", None),
    ], "_c0 string, _c1 string, _c2 string, _c3 string, _c4 string, _c5 string, _c6 string")
    from retarget.sources.activity import conform_activity
    rows = conform_activity(raw).select(F.unix_seconds("event_time").alias("t"), "user_id", "product_id",
                                        "action").collect()
    assert [tuple(r) for r in rows] == [(1486720800, 1, 1111, "search"), (1488528000, 2, None, "buy"),
                                        (None, 3, 2222, "search")]


def test_json_records_keep_nulls(spark):
    import json
    from retarget.functions.text import to_json_records
    df = _odd_events(spark).where("seq = 3")
    record = json.loads(to_json_records(df, {"seq": "id", "event_time": "time", "username": "user"}).first().record)
    assert record == {"id": 3, "time": "2026-03-01 00:00:03", "user": None}


def test_line_numbers_across_splits(spark, scratch_dir):
    # Made-up log lines, in a file larger than one read split.
    root = os.path.join(scratch_dir, "split-lines")
    os.makedirs(os.path.join(root, "logs"))
    lines = [f"01/Mar/2026:00:00:{i % 60:02d}, {i}, 1110, 1, search" for i in range(40_000)]
    with open(os.path.join(root, "logs", "big.log"), "w") as f:
        f.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        got = {(r.line_no, r.value) for r in read_legacy_files(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {(i + 1, v) for i, v in enumerate(lines)}


def test_csv_glob_reads_only_matching_files(spark, scratch_dir):
    # Made-up archive files: one matching the glob, one not.
    root = os.path.join(scratch_dir, "globbed")
    os.makedirs(root)
    with open(os.path.join(root, "a.csv"), "w") as f:
        f.write("2026-03-01 00:00:01,ann,1,1110,1,search\n")
    with open(os.path.join(root, "b.txt"), "w") as f:
        f.write("2026-03-01 00:00:02,bob,2,2220,2,buy\n")
    rows = read_activity_csv(spark, root, glob="*.csv").collect()
    assert [(r.username, r.user_id, r.action) for r in rows] == [("ann", 1, "search")]


def test_csv_has_a_row_for_every_line_that_is_not_empty(spark, scratch_dir):
    root = os.path.join(scratch_dir, "blank-lines")
    os.makedirs(root)
    with open(os.path.join(root, "a.csv"), "w") as f:
        f.write("2026-03-01 00:00:01,ann,1,1110,1,buy\n\n   \n2026-03-01 00:00:02,bob,x,1111\n"
                "2026-03-01 00:00:03,cy,3,1112,1,search,more\n")
    rows = read_activity_csv(spark, root).collect()
    assert sorted([r.username, r.user_id, r.product_id, r.action] for r in rows if r.username) == [
        ["ann", 1, 1110, "buy"], ["bob", None, 1111, None], ["cy", 3, 1112, "search"]]
    assert [tuple(r) for r in rows if not r.username] == [(None,) * 6]
