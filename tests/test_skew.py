"""A key holding a third of all rows: results stay exact and the plans trim the
hot key before it is shuffled."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from retarget.operators import counts, targeting
from tests.golden import ACTIVITY_SCHEMA


def _skewed_log(spark, n=30_000, seed=7):
    """Made-up events: shopper 7 in category 1 sends a third of them, often in the
    same second, and never buys there; other keys buy now and then."""
    rnd = random.Random(seed)
    base = dt.datetime(2026, 3, 1)
    rows = []
    for seq in range(n):
        if seq % 3 == 0:
            user, cat, action = 7, 1, "search"
            t = base + dt.timedelta(seconds=rnd.randrange(2000))
        else:
            user, cat = rnd.randrange(1, 300), rnd.randrange(1, 11)
            action = "buy" if rnd.random() < 0.05 else "search"
            t = base + dt.timedelta(seconds=rnd.randrange(200_000))
        prefix = "100" if cat == 10 else str(cat) * 3
        rows.append((seq, seq * 28 // n, t, f"u{user}", user, int(prefix + str(rnd.randrange(50))), cat, action))
    rows += rows[:50]
    return rows


def test_hot_key_results_are_exact(spark):
    rows = _skewed_log(spark)
    log = spark.createDataFrame(rows, ACTIVITY_SCHEMA).repartition(8)
    events = {r[0]: r for r in rows}.values()
    buyers = {(r[4], r[6]) for r in events if r[7] == "buy"}
    latest = {}
    for r in events:
        if r[7] == "search" and (r[4], r[6]) not in buyers:
            slot = (r[4], r[6], r[2])
            if slot not in latest or (latest[slot][1], latest[slot][0]) < (r[1], r[0]):
                latest[slot] = r
    per_key = defaultdict(list)
    for r in latest.values():
        per_key[(r[4], r[6])].append(r)
    expected = Counter()
    for key, rs in per_key.items():
        for rank, r in enumerate(sorted(rs, key=lambda r: r[2], reverse=True)[:3], 1):
            expected[(key[0], key[1], rank, r[0])] += 1
    got = Counter((r.user_id, r.category_id, r.rank, r.seq)
                  for r in targeting.recent_unconverted_searches(log, 3).collect())
    assert got == expected
    purchases = Counter((r[6], r[5]) for r in events if r[7] == "buy")
    assert {(r.category_id, r.product_id): r.purchase_count for r in counts.purchase_counts(log).collect()} == \
        dict(purchases)


def test_hot_key_is_trimmed_before_the_shuffle(spark):
    log = spark.createDataFrame(_skewed_log(spark, 3000), ACTIVITY_SCHEMA)
    plan = targeting.recent_unconverted_searches(log, 3)._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.split("Exchange hashpartitioning(user_id")[1]
    assert "WindowGroupLimit" in before_shuffle and "Partial" in before_shuffle
