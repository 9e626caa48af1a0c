"""Counting operators: product popularity, persistent searchers, stage counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retarget.functions.events import in_small_parts, is_valid_buy, is_valid_search, one_per_event
from retarget.operators.targeting import (
    converted_key_set,
    top_k,
    valid_buys,
    valid_searches,
)
from retarget.schema import KEY, SEARCH_KEY


def purchase_counts(activity: DataFrame) -> DataFrame:
    """Purchase events (not buyers) per category and product; unsold products have
    no row.  The category is taken as recorded.

    Copies are removed on ``seq`` first (an evenly spread shuffle); the count is
    then aggregated partially per task, so a best seller does not overload the task
    that owns its key.
    """
    buys = valid_buys(activity).where(F.col("product_id").isNotNull())
    buys = one_per_event(buys.select(*[c for c in ("seq", "category_id", "product_id") if c in buys.columns]))
    return buys.groupBy("category_id", "product_id").agg(F.count(F.lit(1)).alias("purchase_count"))


def product_purchase_counts(activity: DataFrame) -> DataFrame:
    """Purchase events per product, whatever category they carry."""
    buys = valid_buys(activity).where(F.col("product_id").isNotNull())
    buys = one_per_event(buys.select(*[c for c in ("seq", "product_id") if c in buys.columns]))
    return buys.groupBy("product_id").agg(F.count(F.lit(1)).alias("purchase_count"))


def popular_products(counts: DataFrame, k: int = 4) -> DataFrame:
    """Each category's ``k`` best sellers; the smaller product id wins a tie."""
    return top_k(counts, ["category_id"], [F.col("purchase_count").desc(), F.col("product_id").asc()], k) \
        .select("category_id", "rank", "product_id", "purchase_count")


def persistent_searchers(activity: DataFrame, min_searches: int = 3) -> DataFrame:
    """Keys that searched at least ``min_searches`` times and never bought.

    Search events are counted per key with partial aggregation, so each key is
    one row before the anti join against the buyers.
    """
    searches = valid_searches(activity, extra=())
    searches = one_per_event(searches.select(*[c for c in ("seq", *KEY) if c in searches.columns]))
    counted = searches.groupBy(*KEY).agg(F.count(F.lit(1)).alias("search_count"))
    frequent = counted.where(F.col("search_count") >= F.lit(min_searches))
    return frequent.join(converted_key_set(activity), KEY, "left_anti")


def count_stages(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per named stage with its row count; each stage is one aggregation
    (no rows reach the driver) and the results are combined with a union."""
    out = None
    for name, df in stages.items():
        row = df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("stage"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def stage_counts(activity: DataFrame) -> DataFrame:
    """Row counts after each stage of the batch job, one row per stage.

    ``input`` all rows; ``events`` distinct arrivals; ``buys`` and ``searches``
    valid events; ``unconverted`` searches of keys without a purchase; ``targets``
    those collapsed to one per shopper, category and second; ``purchase_counts``
    the number of (category, product) rows of the count table.  All but the last come from
    one pass: events are summed per key and second, then per key, then in all.  Copies share
    their key and second, so one shuffle brings together what the first two steps need.
    """
    flag = {name: F.coalesce(valid, F.lit(False)).cast("int").alias(name)
            for name, valid in (("buys", is_valid_buy()), ("searches", is_valid_search()))}
    rows = in_small_parts(activity.select("seq", *SEARCH_KEY, *flag.values()), *SEARCH_KEY)
    events = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("input"))
    per_second = events.groupBy(*SEARCH_KEY).agg(F.count(F.lit(1)).alias("events"),
                                                 *(F.sum(c).alias(c) for c in ("input", "buys", "searches")))
    sums = [F.sum(c).alias(c) for c in ("input", "events", "buys", "searches")]
    per_key = per_second.groupBy(*KEY).agg(*sums, F.count_if(F.col("searches") > 0).alias("seconds"))
    totals = per_key.agg(*sums, *(F.sum(F.when(F.col("buys") == 0, F.col(c))).alias(name)
                                  for name, c in (("unconverted", "searches"), ("targets", "seconds"))))
    counted = totals.unpivot([], totals.columns, "stage", "row_count")
    products = activity.where(is_valid_buy() & F.col("product_id").isNotNull()) \
        .select("category_id", "product_id").distinct()
    return counted.unionByName(count_stages({"purchase_counts": products})) \
        .select("stage", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
