"""Lookup shapes that SQL cannot state: JSON records and the clustered layout."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from retarget import queries, sql
from tests.conftest import data_dir, duck_connection, duck_rows


def _micros(text: str) -> int:
    t = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    return round(t.timestamp() * 1_000_000)


def test_json_records_hold_the_lookup_rows(spark):
    root = data_dir("odd")
    got = Counter()
    for r in queries.lookup_records_json(spark, root).collect():
        rec = json.loads(r.record)
        assert set(rec) == {"userid", "user", "categoryid", "time", "productid"}
        assert (rec["userid"], rec["categoryid"]) == (r.user_id, r.category_id)
        got[(r.user_id, r.category_id, r.rank, _micros(rec["time"]), rec["productid"], rec["user"])] += 1
    _, expected = duck_rows(duck_connection(root), sql.load("recent_by_user_category"))
    assert got == expected


def test_clustered_table_keeps_keys_together_newest_first(spark):
    df = queries.cluster_search_table(spark, data_dir("sf0.01"))
    rows = df.select("user_id", "category_id", "event_time", F.input_file_name().alias("f")).collect()
    files_of_key = {}
    per_file = {}
    for r in rows:
        files_of_key.setdefault((r.user_id, r.category_id), set()).add(r.f)
        per_file.setdefault(r.f, []).append((r.user_id, r.category_id, r.event_time))
    assert all(len(f) == 1 for f in files_of_key.values())
    for seq in per_file.values():
        keys = [(u, c) for u, c, _ in seq]
        assert keys == sorted(keys)
        for i in range(1, len(seq)):
            if seq[i][:2] == seq[i - 1][:2]:
                assert seq[i][2] < seq[i - 1][2]


def test_sql_view_sees_the_log(spark):
    from retarget.operators.lookups import sql_over_activity
    from tests.golden import GOLDEN_LOG, ODD_ROWS, activity
    log = activity(spark, GOLDEN_LOG + ODD_ROWS)
    got = sql_over_activity(log, "SELECT action, count(*) AS n FROM activity GROUP BY action")
    expected = Counter(r[7] for r in GOLDEN_LOG + ODD_ROWS)
    assert {r.action: r.n for r in got.collect()} == dict(expected)
