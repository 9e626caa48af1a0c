"""How shoppers move through the shop: their visits, and what they search next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retarget.functions.events import in_small_parts, is_valid_buy, is_valid_search, one_per_event
from retarget.operators.targeting import valid_searches
from retarget.schema import BUY, KEY


def _with_start(rows: DataFrame, keys: list[str], start: str, end: str, pause_seconds: int) -> DataFrame:
    """Rows with the ``visit_start`` of the visit they belong to, within their ``keys``."""
    order = Window.partitionBy(*keys).orderBy(start)
    last = F.lag(end).over(order)
    begins = last.isNull() | (F.col(start) > last + F.make_dt_interval(secs=F.lit(pause_seconds)))
    return rows.withColumn("_begin", F.when(begins, F.col(start))).withColumn(
        "visit_start", F.last("_begin", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))


def shopper_visits(activity: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """One row per visit of a shopper: its first and last event, the number of searches and
    purchases, and the categories searched but not bought in it (``abandoned``).

    A pause of more than ``pause_seconds`` ends a visit.  Events are put in order per shopper and day, and
    what they give, one row per visit and day, is put together where a visit goes on after
    midnight.  So no task orders the whole history of a busy shopper.
    """
    events = one_per_event(in_small_parts(activity.where(is_valid_search() | is_valid_buy()).select(
        "seq", "user_id", "event_time", "category_id", (F.col("action") == BUY).alias("_buy"),
        F.to_date("event_time").alias("_day")), "user_id", "_day"))
    moments = events.groupBy("user_id", "_day", "event_time", "category_id").agg(
        F.count_if(~F.col("_buy")).alias("searches"), F.count_if("_buy").alias("buys"))
    searched, bought = (F.collect_set(F.when(F.col(c) > 0, F.col("category_id"))) for c in ("searches", "buys"))
    sums = [F.sum(c).alias(c) for c in ("searches", "buys")]
    parts = _with_start(moments, ["user_id", "_day"], "event_time", "event_time", pause_seconds).groupBy(
        "user_id", "_day", F.col("visit_start").alias("_start")).agg(
        F.max("event_time").alias("_end"), searched.alias("_searched"), bought.alias("_bought"), *sums)
    visits = _with_start(in_small_parts(parts, "user_id"), ["user_id"], "_start", "_end", pause_seconds)
    searched, bought = (F.flatten(F.collect_list(c)) for c in ("_searched", "_bought"))
    return visits.groupBy("user_id", "visit_start").agg(
        F.max("_end").alias("visit_end"), *sums, F.array_sort(F.array_except(searched, bought)).alias("abandoned"))


def next_searched_products(activity: DataFrame, best: int = 4) -> DataFrame:
    """For each product, the ``best`` products that shoppers most often search directly after it in the
    same category: ``(product_id, rank, next_product_id, pair_count)``.

    Searches are put in order per shopper, category and day, and the last of a day is paired with the first
    of the key's next day, so no task orders the whole history of a busy shopper.  One shuffle by key and day
    serves to remove copies, to order the searches and to find the ends of each day, which copies don't change.
    """
    dealt = in_small_parts(valid_searches(activity, ()).select(
        "seq", *KEY, "event_time", "product_id", F.to_date("event_time").alias("_day")), *KEY, "_day")
    within = Window.partitionBy(*KEY, "_day").orderBy("event_time", "seq")
    place = F.struct("event_time", "seq")
    days = dealt.groupBy(*KEY, "_day").agg(F.min_by("product_id", place).alias("_first"),
                                           F.max_by("product_id", place).alias("product_id"))
    pairs = (one_per_event(dealt).select("product_id", F.lead("product_id").over(within).alias("next_product_id"))
             .unionByName(days.select("product_id", F.lead("_first").over(
                 Window.partitionBy(*KEY).orderBy("_day")).alias("next_product_id"))))
    counted = pairs.where("product_id <> next_product_id").groupBy("product_id", "next_product_id").agg(
        F.count("*").alias("pair_count"))
    order = Window.partitionBy("product_id").orderBy(F.desc("pair_count"), "next_product_id")
    return counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "product_id", "rank", "next_product_id", "pair_count")
