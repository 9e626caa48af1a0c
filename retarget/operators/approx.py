"""Approximate answers from mergeable sketches, which stay small at any scale.

Each task summarises its own rows, so a category's shuffle carries one sketch per task
instead of every product's count or shopper's id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retarget.functions.events import is_valid_buy, is_valid_search, one_per_event
from retarget.operators.targeting import top_k, valid_buys


def approx_popular_products(activity: DataFrame, k: int = 4, tracked: int = 10_000) -> DataFrame:
    """Each category's ``k`` best sellers with estimated purchase counts, from a summary of
    at most ``tracked`` products per category.  Where no product stands out, the products
    named are some of many with about the same count."""
    buys = valid_buys(activity).where(F.col("product_id").isNotNull())
    buys = one_per_event(buys.select(*[c for c in ("seq", "category_id", "product_id") if c in buys.columns]))
    tops = buys.groupBy("category_id").agg(F.expr(f"approx_top_k(product_id, {4 * k}, {tracked})").alias("top"))
    found = tops.select("category_id", F.explode("top").alias("top")).select(
        "category_id", F.col("top.item").alias("product_id"), F.col("top.count").cast("double").alias("estimated_count"))
    return top_k(found, ["category_id"], [F.col("estimated_count").desc(), F.col("product_id").asc()], k) \
        .select("category_id", "rank", "product_id", "estimated_count")


def approx_distinct_searchers(activity: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per category with searches: estimated distinct searchers, and estimated searchers
    without a purchase there, from theta sketches of 2^``lg_k`` entries and their
    difference."""
    rows = activity.where(is_valid_search() | is_valid_buy()).select(
        "category_id", F.when(is_valid_search(), F.col("user_id")).alias("searcher"),
        F.when(is_valid_buy(), F.col("user_id")).alias("buyer"))
    sketches = rows.groupBy("category_id").agg(
        F.expr(f"theta_sketch_agg(searcher, {lg_k})").alias("searchers"),
        F.expr(f"theta_sketch_agg(buyer, {lg_k})").alias("buyers"),
        F.count("searcher").alias("searches")).where("searches > 0")
    return sketches.select(
        "category_id", F.expr("theta_sketch_estimate(searchers)").cast("double").alias("searchers"),
        F.expr("theta_sketch_estimate(theta_difference(searchers, buyers))").cast("double").alias("unconverted"))
