"""The core rule and its rankings on the hand-made golden log."""

from __future__ import annotations

from pyspark.sql import functions as F

from retarget.operators import counts, lists, targeting
from retarget.operators.recommend import recommend_ads
from retarget.operators.stored import batch_local_targets, replayed_batch_local_targets
from tests.golden import ODD_ROWS, GOLDEN_LOG, activity, seqs


def test_select_buys_and_searches(spark):
    log = activity(spark)
    assert seqs(targeting.select_buys(log)) == [8, 11, 12, 14, 17, 19]
    assert seqs(targeting.select_searches(log)) == [1, 2, 3, 4, 5, 6, 7, 9, 10, 15, 16, 18]


def test_unconverted_searches_hide_searches_before_and_after_a_purchase(spark):
    log = activity(spark)
    assert seqs(targeting.unconverted_searches(log)) == [1, 2, 3, 4, 5, 10, 16]
    assert seqs(targeting.unconverted_searches_deduped(log)) == [1, 3, 4, 5, 10, 16]


def test_recent_unconverted_searches(spark):
    rows = targeting.recent_unconverted_searches(activity(spark), 3).orderBy("user_id", "rank").collect()
    assert [(r.user_id, r.rank, r.seq) for r in rows] == [(1, 1, 5), (1, 2, 4), (1, 3, 3), (2, 1, 16), (2, 2, 10)]
    by_user = targeting.recent_unconverted_by_user(activity(spark), 4).orderBy("user_id", "rank").collect()
    assert [(r.user_id, r.seq) for r in by_user] == [(1, 5), (1, 4), (1, 3), (1, 1), (2, 16), (2, 10)]


def test_recent_on_one_batch(spark):
    batch1 = activity(spark).where("batch_id = 1")
    rows = targeting.recent_unconverted_by_user(batch1, 4).orderBy("user_id", "rank").collect()
    assert [(r.user_id, r.seq) for r in rows] == [(1, 5), (1, 6), (1, 4), (1, 3), (2, 10)]


def test_best_sellers(spark):
    top = counts.popular_products(counts.purchase_counts(activity(spark)), 4).orderBy("category_id", "rank")
    assert [tuple(r) for r in top.collect()] == [(1, 1, 1112, 3), (1, 2, 1111, 1), (1, 3, 1115, 1), (2, 1, 2221, 1)]


def test_lists_sets_and_persistent_searchers(spark):
    log = activity(spark)
    got = {(r.user_id, r.category_id): r.searches for r in lists.unconverted_search_lists(log).collect()}
    assert got == {(1, 1): [1111, 1112, 1113, 1112, 1114], (2, 2): [2222, 2223]}
    sets = {(r.user_id, r.category_id): r.searches for r in lists.search_sets(log).collect()}
    assert sets[(1, 1)] == [1111, 1112, 1113, 1114]
    assert [tuple(r) for r in counts.persistent_searchers(log, 3).collect()] == [(1, 1, 5)]


def test_recommendations(spark):
    requests = spark.createDataFrame(
        [(1, 1, 1), (2, 2, None), (3, 3, 2), (4, 2, 1), (5, 4, 3)], "request_id long, user_id long, category_id long"
    )
    rows = recommend_ads(requests, activity(spark)).orderBy("request_id", "rank").collect()
    got = {}
    for r in rows:
        got.setdefault(r.request_id, []).append((r.product_id, r.source))
    assert got == {
        1: [(1114, "recent"), (1112, "recent"), (1113, "recent")],
        2: [(2223, "recent"), (2222, "recent")],
        3: [(2221, "popular")],
    }


def test_batch_local_rule_and_its_replay(spark):
    log = activity(spark)
    table = None
    for b in (1, 2):
        step = batch_local_targets(log.where(F.col("batch_id") == b)).withColumn("w", F.lit(b))
        table = step if table is None else table.join(step.select("user_id", "category_id", "event_time"),
                                                      ["user_id", "category_id", "event_time"], "left_anti").unionByName(step)
    once = replayed_batch_local_targets(log)
    key = ["user_id", "category_id", "event_time", "product_id"]
    assert sorted(tuple(r) for r in table.select(*key).collect()) == sorted(tuple(r) for r in once.select(*key).collect())
    # Stored after both batches: searches 1, 3, 4, 5, 6, 10, 15 and 16.
    assert sorted(r.product_id for r in once.collect()) == sorted([1111, 1113, 1112, 1114, 2221, 2222, 1114, 2223])


def test_odd_rows_are_never_targets(spark):
    log = activity(spark, GOLDEN_LOG + ODD_ROWS)
    # Row 20 has no user name but known ids, so it is a search; the repeated row 1
    # counts once; null ids and other spellings of the actions are neither.
    assert seqs(targeting.unconverted_searches(log)) == [1, 2, 3, 4, 5, 10, 16, 20]
    assert sum(r.purchase_count for r in counts.purchase_counts(log).collect()) == 6
    keys = {(r.user_id, r.category_id) for r in targeting.converted_key_set(log).collect()}
    assert (7, 1) in keys and all(k[0] is not None and k[1] is not None for k in keys)


def test_no_target_key_has_a_purchase(spark):
    log = activity(spark, GOLDEN_LOG + ODD_ROWS)
    overlap = targeting.unconverted_searches(log).join(targeting.converted_key_set(log), ["user_id", "category_id"])
    assert overlap.count() == 0
