"""The approximate queries stay within their stated error."""

from __future__ import annotations

from pyspark.sql import functions as F

from retarget.operators import approx, counts
from retarget.operators.targeting import converted_key_set, valid_searches
from tests.conftest import data_dir


def test_heavy_hitters_within_bounds(spark):
    log = spark.read.parquet(f"{data_dir('sf0.01')}/activity.parquet")
    exact = counts.purchase_counts(log)
    totals = {r.category_id: r.b for r in exact.groupBy("category_id").agg(F.sum("purchase_count").alias("b")).collect()}
    true = {(r.category_id, r.product_id): r.purchase_count for r in exact.collect()}
    fourth = {}
    for r in counts.popular_products(exact, 4).collect():
        fourth[r.category_id] = min(fourth.get(r.category_id, r.purchase_count), r.purchase_count)
    got = approx.approx_popular_products(log, 4).collect()
    assert {r.category_id for r in got} == set(totals)
    for r in got:
        b = totals[r.category_id]
        assert abs(r.estimated_count - true[(r.category_id, r.product_id)]) <= 0.01 * b
        assert true[(r.category_id, r.product_id)] >= fourth[r.category_id] - 0.02 * b
    chosen = {(r.category_id, r.product_id) for r in got}
    for (c, p), n in true.items():
        if n > fourth[c] + 0.02 * totals[c]:
            assert (c, p) in chosen


def test_distinct_searchers_within_five_percent(spark):
    log = spark.read.parquet(f"{data_dir('sf0.01')}/activity.parquet")
    searches = valid_searches(log).select("user_id", "category_id").distinct()
    unconverted = searches.join(converted_key_set(log), ["user_id", "category_id"], "left_anti")
    exact_s = {r.category_id: r["count"] for r in searches.groupBy("category_id").count().collect()}
    exact_u = {r.category_id: r["count"] for r in unconverted.groupBy("category_id").count().collect()}
    for r in approx.approx_distinct_searchers(log).collect():
        assert abs(r.searchers - exact_s[r.category_id]) <= 0.05 * exact_s[r.category_id]
        want = exact_u.get(r.category_id, 0)
        assert abs(r.unconverted - want) <= max(0.05 * want, 0.5)


def _log(spark, rows):
    return spark.createDataFrame(rows, "user_id long, category_id long, product_id long, action string").withColumns(
        {"username": F.lit("u"), "event_time": F.current_timestamp(), "seq": F.monotonically_increasing_id()})


def test_a_category_without_best_sellers_still_has_rows(spark):
    log = _log(spark, [(i, 1, i, "buy") for i in range(5000)])
    assert [r.rank for r in approx.approx_popular_products(log).orderBy("rank").collect()] == [1, 2, 3, 4]


def test_few_searchers_left_among_many_buyers(spark):
    people = spark.range(200_000).select(F.col("id").alias("user_id"))
    facts = {"category_id": F.lit(3).cast("long"), "product_id": F.lit(3330).cast("long"), "username": F.lit("u"),
             "event_time": F.current_timestamp()}
    searches = people.withColumns({**facts, "action": F.lit("search"), "seq": F.col("user_id")})
    buys = people.where("user_id % 10 > 0").withColumns({**facts, "action": F.lit("buy"), "seq": F.col("user_id") + 1_000_000})
    row = approx.approx_distinct_searchers(searches.unionByName(buys)).first()
    assert abs(row.unconverted - 20_000) < 1000 and abs(row.searchers - 200_000) < 4000
