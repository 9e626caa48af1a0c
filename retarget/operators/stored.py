"""Operators on the stored search table.

The stored table is keyed by shopper, category and second.  Writes append whole
batches and a later write of a key replaces an earlier one, so the current table is
resolved on read: per key the highest write batch wins, then the highest product
id, then a row with a user name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retarget.functions.events import in_small_parts, is_valid_buy, is_valid_search, utc_literal, utc_seconds
from retarget.operators.targeting import (
    collapse_searches,
    converted_key_set,
    latest_per_key,
    top_k,
    top_k_collapsed,
    valid_buys,
    valid_searches,
)
from retarget.schema import KEY, SEARCH_KEY, STORED_COLUMNS

STORED_WITH_BATCH = STORED_COLUMNS + ["batch_id"]


def _write_order(df: DataFrame) -> list:
    """Which of a key's stored rows is current: the highest write batch, then the
    highest product id, then a row with a user name."""
    order = [F.col("batch_id"), F.col("product_id"), F.col("username").isNotNull(), F.col("username")]
    return order if "batch_id" in df.columns else order[1:]


def current_rows(stored: DataFrame) -> DataFrame:
    """The stored table as its key defines it: one row per shopper, category and
    second.  Exact repeats count once."""
    cols = [c for c in STORED_WITH_BATCH if c in stored.columns]
    return latest_per_key(stored.select(*cols), SEARCH_KEY, _write_order(stored)).select(*cols)


def recent_stored_by_key(stored: DataFrame, k: int = 3) -> DataFrame:
    """For every key of the raw stored table, its ``k`` newest current rows.  Key
    resolution runs inside the ranking's partitioning: one shuffle in all."""
    ranked = top_k_collapsed(stored, KEY, [F.col("event_time").desc()], k, SEARCH_KEY,
                             [c.desc() for c in _write_order(stored)])
    return ranked.select("user_id", "category_id", "rank", "event_time", "product_id", "username")


def recent_stored_by_user(stored: DataFrame, k: int = 4) -> DataFrame:
    """For every shopper of the raw stored table, the ``k`` newest current rows
    across categories, ties going to the smaller category id."""
    ranked = top_k_collapsed(stored, ["user_id"], [F.col("event_time").desc(), F.col("category_id").asc()], k,
                             SEARCH_KEY, [c.desc() for c in _write_order(stored)])
    return ranked.select("user_id", "rank", "category_id", "event_time", "product_id", "username")


def upsert(existing: DataFrame, new_rows: DataFrame, key=SEARCH_KEY) -> DataFrame:
    """The table after writing ``new_rows``: every new row, plus each existing row
    whose key has no new row.  Both sides hold one row per key, so one aggregation in
    which new rows win does it, and ``new_rows`` is computed once."""
    cols = [c for c in existing.columns if c in new_rows.columns]
    both = existing.select(*cols, F.lit(0).alias("_new")).unionByName(new_rows.select(*cols, F.lit(1).alias("_new")))
    return latest_per_key(both, key, ("_new",)).select(*cols)


def retract_purchased(stored: DataFrame, activity: DataFrame) -> DataFrame:
    """Remove stored rows of every key that now has a valid purchase."""
    return current_rows(stored).join(converted_key_set(activity), KEY, "left_anti")


def drop_deleted_keys(rows: DataFrame, deletions: DataFrame) -> DataFrame:
    """Remove rows of the keys listed in ``deletions``.  A null category matches
    nothing, and repeated requests change nothing."""
    requests = deletions.select(*KEY).where(F.col("category_id").isNotNull()).distinct()
    return rows.join(requests, KEY, "left_anti")


def apply_deletions(stored: DataFrame, deletions: DataFrame) -> DataFrame:
    """The current stored rows of keys not listed in ``deletions``."""
    return drop_deleted_keys(current_rows(stored), deletions)


def searches_for_user(stored: DataFrame, user_id: int, category_id: int | None = None) -> DataFrame:
    """A shopper's stored rows, all categories, flagging those in ``category_id``.

    The user filter is on a grouping column, so Catalyst pushes it below the
    key resolution into the Parquet scan.
    """
    rows = current_rows(stored.where(F.col("user_id") == F.lit(user_id)))
    flag = (F.col("category_id") == F.lit(category_id)) if category_id is not None else F.lit(True)
    return rows.select(*STORED_COLUMNS, F.coalesce(flag, F.lit(False)).alias("in_category"))


def searches_on_date(stored: DataFrame, user_id: int, day: str) -> DataFrame:
    """A shopper's stored rows on one UTC calendar day (half-open range)."""
    start = utc_literal(day)
    in_day = (F.col("event_time") >= start) & (F.col("event_time") < F.timestamp_seconds(F.lit(utc_seconds(day) + 86400)))
    rows = current_rows(stored.where((F.col("user_id") == F.lit(user_id)) & in_day))
    return rows.select(*STORED_COLUMNS)


def preview_searches(stored: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` stored rows in key order, newest first within a key.

    The first rows of every task give the last key that can be shown, so only rows up to it are
    resolved.  Rows written again share a key, so more are taken until they hold ``n`` keys."""
    order = [F.col("user_id"), F.col("category_id"), F.col("event_time").desc()]
    taken = n
    while True:
        first = stored.select(*SEARCH_KEY).orderBy(*order).limit(taken)
        found = first.agg(F.count("*"), F.count_distinct(*SEARCH_KEY),
                          F.max(F.struct("user_id", "category_id", -F.unix_micros("event_time")))).first()
        if found[0] < taken or found[1] >= n:
            break
        taken *= 4
    if found[2] is not None:
        place = F.struct("user_id", "category_id", -F.unix_micros("event_time"))
        stored = stored.where((F.col("user_id") <= found[2][0]) & (place <= F.struct(*(F.lit(x).cast("long") for x in found[2]))))
    return current_rows(stored).select(*STORED_COLUMNS).orderBy(*order).limit(n)


def recent_by_user_category(rows: DataFrame, k: int = 3) -> DataFrame:
    """For every key, its ``k`` newest rows."""
    return top_k(rows, KEY, [F.col("event_time").desc()], k).select(
        "user_id", "category_id", "rank", "event_time", "product_id", "username"
    )


def recent_by_user(rows: DataFrame, k: int = 4) -> DataFrame:
    """For every shopper, the ``k`` newest rows across categories, ties going to the
    smaller category id."""
    return top_k(rows, ["user_id"], [F.col("event_time").desc(), F.col("category_id").asc()], k).select(
        "user_id", "rank", "category_id", "event_time", "product_id", "username"
    )


def batch_local_targets(activity: DataFrame) -> DataFrame:
    """The live streaming rule on one batch of events: searches whose key bought in
    the same batch are dropped, the rest collapse to one per key and second (the
    latest arrival wins)."""
    searches = valid_searches(activity, extra=())
    kept = searches.join(converted_key_set(activity), KEY, "left_anti")
    return latest_per_key(kept, SEARCH_KEY, ("seq",)).select(*STORED_COLUMNS)


def refresh_with_batch(table: DataFrame, batch: DataFrame) -> DataFrame:
    """One step of the incremental refresh: delete every row of keys that bought in
    ``batch``, then add the batch's unconverted searches, replacing rows with the
    same key and second."""
    buyers = converted_key_set(batch)
    kept = table.select(*STORED_COLUMNS).join(buyers, KEY, "left_anti")
    return upsert(kept, batch_local_targets(batch))


def table_versions(base: DataFrame, activity: DataFrame, batches: list[int]) -> DataFrame:
    """Every version of the stored table while ``batches`` are applied in order: each row once, with
    the first version (batch id) that has it, ``since``, and the batch that ends it, ``until``.

    Applying a batch deletes the rows of keys that bought in it, then adds its
    unconverted searches (``batch_local_targets``), replacing rows of the same key
    and second.  So a row of ``base``, or a search whose key did not buy in its own batch, lives
    until the key's next purchase batch or the next write of the same key and second,
    whichever comes first.  A search that its own batch suppresses may end the row before it,
    as that batch deletes this row anyway.

    Rows move twice: by key and second to be put in order, and by key to meet the purchase
    batches.  The second move is a join, so Spark can split a busy key there.
    """
    never = F.lit(2 ** 62)
    searches = valid_searches(activity).withColumn("since", F.col("batch_id").cast("long")).drop("batch_id")
    rows = searches.unionByName(
        base.select(*STORED_COLUMNS, F.lit(int(batches[0]) - 1).cast("long").alias("since")), allowMissingColumns=True)
    writes = latest_per_key(in_small_parts(rows, *SEARCH_KEY), SEARCH_KEY + ["since"], ("seq",))
    writes = writes.withColumn("_replaced", F.lead("since").over(Window.partitionBy(*SEARCH_KEY).orderBy("since")))
    purchases = valid_buys(activity, extra=("batch_id",)).groupBy(*KEY).agg(
        F.collect_set(F.col("batch_id").cast("long")).alias("_buys"))
    next_buy = F.array_min(F.filter("_buys", lambda b: b >= F.col("since")))
    return (writes.select(*STORED_COLUMNS, "since", "_replaced").join(purchases, KEY, "left")
            .withColumn("until", F.least(next_buy, "_replaced", never)).where("since < until")
            .select(*STORED_COLUMNS, "since", "until"))


def replayed_batch_local_targets(activity: DataFrame) -> DataFrame:
    """The table the live streaming rule leaves after every archive batch has been
    applied in order, computed in one pass.

    Purchases only filter searches of their own batch and nothing is deleted, so a
    key and second ends with the row of its latest batch (then latest arrival)
    among the searches that survived their own batch's filter.
    """
    events = in_small_parts(activity.where(is_valid_search() | is_valid_buy()).select(
        *SEARCH_KEY, "product_id", "username", "seq", "batch_id", is_valid_buy().alias("_buy")), *KEY, "batch_id")
    bought = F.max("_buy").over(Window.partitionBy(*KEY, "batch_id"))
    kept = events.withColumn("_bought", bought).where(~F.col("_bought")).drop("_buy", "_bought")
    return collapse_searches(in_small_parts(kept, *SEARCH_KEY)).select(*STORED_COLUMNS)
