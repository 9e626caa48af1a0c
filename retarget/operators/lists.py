"""List-shaped results: searched products per shopper and category.

A list holds one element per search of its key, so its size grows with the key's
activity; it is built with partial aggregation (``collect_list`` merges per-task
partial lists) and ordered once per key.  For very active keys prefer the ranked
forms (``recent_unconverted_searches``), which are bounded per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retarget.functions.events import one_per_event
from retarget.operators.targeting import converted_key_set, valid_searches
from retarget.schema import KEY


def ordered_product_lists(searches: DataFrame, time_col: str = "event_time",
                          without: DataFrame | None = None) -> DataFrame:
    """Per key, the product ids of its rows ordered by time, then product id;
    repeats kept.  The keys of ``without`` get no list.

    Lists are sorted per key and UTC day first, in parallel, and the day lists are
    then concatenated in day order, so a very active key's sorting is spread over
    many tasks; only the final concatenation sees the whole list.
    """
    day = F.floor(F.unix_seconds(F.col(time_col)) / F.lit(86400)).alias("_day")
    pairs = F.collect_list(F.struct(F.col(time_col).alias("t"), F.col("product_id").alias("p")))
    per_day = searches.groupBy(*KEY, day).agg(
        F.transform(F.array_sort(pairs), lambda x: x["p"]).alias("_products"))
    if without is not None:
        per_day = per_day.join(without, KEY, "left_anti")
    days = F.array_sort(F.collect_list(F.struct("_day", "_products")))
    return per_day.groupBy(*KEY).agg(
        F.flatten(F.transform(days, lambda d: d["_products"])).alias("searches"))


def search_lists(activity: DataFrame, without: DataFrame | None = None) -> DataFrame:
    """For every key, the ordered list of searched products, converted or not; the keys of
    ``without`` are left out."""
    searches = valid_searches(activity, extra=())
    searches = one_per_event(searches.select(*[c for c in ("seq", *KEY, "event_time", "product_id")
                                                if c in searches.columns]))
    return ordered_product_lists(searches, without=without)


def search_sets(activity: DataFrame) -> DataFrame:
    """For every key, each searched product once, ascending.  Duplicates are
    removed inside the partial aggregation, before the shuffle."""
    searches = valid_searches(activity, extra=())
    return searches.groupBy(*KEY).agg(F.array_sort(F.collect_set("product_id")).alias("searches"))


def unconverted_search_lists(activity: DataFrame) -> DataFrame:
    """Lists of keys that never bought.  Buyers go while there is one row per key and day,
    before their whole lists are put together."""
    return search_lists(activity, without=converted_key_set(activity))


def lists_from_rows(rows: DataFrame) -> DataFrame:
    """The legacy list shape of stored search rows: per key, products by time."""
    return ordered_product_lists(rows)


def merge_search_lists(stored_lists: DataFrame, activity: DataFrame) -> DataFrame:
    """Incremental refresh of stored lists with a new batch of activity.

    A stored list is kept when its key has no purchase in the batch; the batch's
    own searches are appended after it, unchecked against the batch's purchases.
    Keys with neither have no row; a kept empty list stays empty.
    """
    stored = stored_lists.select(*KEY, F.col("searches").alias("_old"))
    kept = stored.join(converted_key_set(activity), KEY, "left_anti")
    new = search_lists(activity).withColumnRenamed("searches", "_new")
    merged = kept.join(new, KEY, "full_outer")
    empty = F.array().cast("array<bigint>")
    return merged.select(
        *KEY, F.concat(F.coalesce("_old", empty), F.coalesce("_new", empty)).alias("searches")
    )
