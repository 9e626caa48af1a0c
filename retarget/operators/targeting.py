"""The core rule: advertise again to shoppers who searched a category without buying.

A shopper and category (the key) is *converted* once it has any purchase, earlier
or later than the search; the purchase's product and time play no part.  Every
search of a converted key is suppressed.

Plans are arranged for skewed keys (one shopper may send a large share of all
events): rows are collapsed with partial aggregation before they are shuffled,
per-key rankings use a window group limit that trims each key map-side, and the
suppression anti join runs after those reductions whenever it removes whole keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retarget.functions.events import is_valid_buy, is_valid_search, one_per_event
from retarget.schema import BUY, KEY, SEARCH, SEARCH_KEY

SEARCH_COLUMNS = ["seq", "event_time", "user_id", "category_id", "product_id", "username"]


def _present(df: DataFrame, cols: Sequence[str]) -> list[str]:
    return [c for c in cols if c in df.columns]


def select_buys(activity: DataFrame) -> DataFrame:
    """Purchase rows (action exactly ``buy``), projected to shopper, category and
    product.  Repeated rows and rows with null ids are kept as they are."""
    cols = _present(activity, ["seq", "user_id", "category_id", "product_id"])
    return activity.where(F.col("action") == F.lit(BUY)).select(*cols)


def select_searches(activity: DataFrame) -> DataFrame:
    """Search rows (action exactly ``search``) with time and user name."""
    cols = _present(activity, SEARCH_COLUMNS)
    return activity.where(F.col("action") == F.lit(SEARCH)).select(*cols)


def valid_searches(activity: DataFrame, extra: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Searches with a known shopper, category and product; copies not yet removed."""
    cols = _present(activity, SEARCH_COLUMNS + list(extra))
    return activity.where(is_valid_search()).select(*cols)


def valid_buys(activity: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Purchases with a known shopper and category; copies not yet removed."""
    cols = _present(activity, ["seq", "event_time", "user_id", "category_id", "product_id"] + list(extra))
    return activity.where(is_valid_buy()).select(*cols)


def converted_key_set(activity: DataFrame) -> DataFrame:
    """Distinct keys with at least one valid purchase (the suppression list).

    The distinct is a partial aggregation, so a busy buyer's rows collapse in each
    map task before the shuffle.  Copies of an event do not change the set.
    """
    return activity.where(is_valid_buy()).select(*KEY).distinct()


def converted_keys(activity: DataFrame) -> DataFrame:
    """The suppression list with its evidence: purchase events per key and the
    first and last purchase time."""
    buys = one_per_event(valid_buys(activity))
    return buys.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("buy_count"),
        F.min("event_time").alias("first_buy"),
        F.max("event_time").alias("last_buy"),
    )


def drop_converted(rows: DataFrame, activity: DataFrame) -> DataFrame:
    """Remove the rows of every key that has a valid purchase in ``activity``."""
    return rows.join(converted_key_set(activity), KEY, "left_anti")


def unconverted_searches(activity: DataFrame) -> DataFrame:
    """Every valid search event of a key that never bought: one row per event, same-
    second searches all kept."""
    searches = one_per_event(valid_searches(activity, extra=()))
    return drop_converted(searches, activity).select(*_present(searches, SEARCH_COLUMNS))


def latest_per_key(df: DataFrame, key: Sequence[str] = SEARCH_KEY,
                   order: Sequence[Column | str] = ("batch_id", "seq")) -> DataFrame:
    """Keep one row per ``key``: the one that is greatest by ``order``.

    Implemented as a grouped ``max_by`` of the remaining columns, which Spark
    aggregates partially in each task before the shuffle, so repeated keys and
    copies shrink before they move.  Order columns missing from ``df`` are skipped.
    """
    order_cols = [
        F.col(o) if isinstance(o, str) else o
        for o in order
        if not isinstance(o, str) or o in df.columns
    ]
    rest = [c for c in df.columns if c not in key]
    if not rest:
        return df.select(*key).distinct()
    winner = F.max_by(F.struct(*rest), F.struct(*order_cols)) if order_cols else F.first(F.struct(*rest))
    return df.groupBy(*key).agg(winner.alias("_w")).select(*key, *[F.col(f"_w.{c}").alias(c) for c in rest])


def collapse_searches(searches: DataFrame) -> DataFrame:
    """One search per shopper, category and second: the newest write batch, then
    the latest arrival, wins."""
    return latest_per_key(searches, SEARCH_KEY, ("batch_id", "seq"))


def latest_searches(activity: DataFrame) -> DataFrame:
    """All valid searches, converted or not, collapsed to one per key and second."""
    return collapse_searches(valid_searches(activity)).select(*SEARCH_COLUMNS)


def unconverted_searches_deduped(activity: DataFrame) -> DataFrame:
    """The stored form of the core rule: unconverted searches, one per shopper,
    category and second."""
    collapsed = collapse_searches(valid_searches(activity))
    return drop_converted(collapsed, activity).select(*SEARCH_COLUMNS)


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each partition by ``order``, numbered from 1.

    ``row_number`` compared with a literal lets Spark insert a window group limit,
    which keeps at most ``k`` rows per group in each task before the shuffle.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= F.lit(k))
        .withColumn(rank_col, F.col(rank_col).cast("int"))
    )


def top_k_collapsed(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int,
                    collapse_key: Sequence[str], collapse_order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each partition by ``order`` after collapsing rows to
    one per ``collapse_key`` (greatest by ``collapse_order``), numbered from 1.

    ``collapse_key`` extends ``partition`` and ``order`` orders by its remaining
    columns, so ``dense_rank`` numbers the distinct collapsed rows.  Each task keeps
    only the rows of the ``k`` first ranks of a partition before the one shuffle
    on ``partition``; the collapse then runs inside that partitioning.
    """
    ranked = df.withColumn(rank_col, F.dense_rank().over(Window.partitionBy(*partition).orderBy(*order)))
    ranked = ranked.where(F.col(rank_col) <= F.lit(k))
    win = Window.partitionBy(*collapse_key).orderBy(*collapse_order)
    return (
        ranked.withColumn("_pick", F.row_number().over(win))
        .where(F.col("_pick") == F.lit(1))
        .drop("_pick")
        .withColumn(rank_col, F.col(rank_col).cast("int"))
    )


def _newest_arrival(df: DataFrame) -> list[Column]:
    return [F.col(c).desc() for c in ("batch_id", "seq") if c in df.columns]


def recent_unconverted_searches(activity: DataFrame, k: int = 3) -> DataFrame:
    """For each key without a purchase, its ``k`` newest searches (one per second).

    Suppression removes whole keys and ranking is within a key, so the two commute:
    the ranking runs first and trims every key to ``k`` seconds in each task
    before the single shuffle, and the anti join then sees at most ``k`` rows per
    key.
    """
    searches = valid_searches(activity)
    ranked = top_k_collapsed(searches, KEY, [F.col("event_time").desc()], k, SEARCH_KEY,
                             _newest_arrival(searches))
    return drop_converted(ranked, activity).select(
        "user_id", "category_id", "rank", "event_time", "product_id", "username", "seq"
    )


def recent_unconverted_by_user(activity: DataFrame, k: int = 4) -> DataFrame:
    """For each shopper, the ``k`` newest unconverted searches across categories,
    ties going to the smaller category id.

    They are among the ``k`` newest of each category, so only those meet the buyers.
    """
    newest = recent_unconverted_searches(activity, k).drop("rank")
    ranked = top_k(newest, ["user_id"], [F.col("event_time").desc(), F.col("category_id").asc()], k)
    return ranked.select("user_id", "rank", "category_id", "event_time", "product_id", "username", "seq")


def category_conversion(activity: DataFrame) -> DataFrame:
    """Per category: distinct shoppers who searched, who bought, and who searched
    without ever buying there (the retargeting audience).

    One aggregation per key, then one per category: each key becomes a single row
    with two flags before it is counted, so a busy shopper costs one row.
    """
    events = activity.where(is_valid_search() | is_valid_buy()).select(
        *KEY, is_valid_search().alias("_s"), is_valid_buy().alias("_b"))
    per_key = events.groupBy(*KEY).agg(F.max("_s").alias("searched"), F.max("_b").alias("bought"))
    return per_key.groupBy("category_id").agg(
        F.count_if("searched").cast("bigint").alias("searchers"),
        F.count_if("bought").cast("bigint").alias("buyers"),
        F.count_if(F.col("searched") & ~F.col("bought")).cast("bigint").alias("unconverted_searchers"),
    )


def conversion_latency(activity: DataFrame) -> DataFrame:
    """For every key that searched before its first purchase: the first search, the
    first purchase and the seconds between them, to time retargeting campaigns.

    One partially aggregated pass per key: the earliest search and the earliest
    purchase are plain minimums, so a busy key is one row per task before the
    shuffle.
    """
    events = activity.where(is_valid_search() | is_valid_buy()).select(
        *KEY,
        F.when(is_valid_search(), F.col("event_time")).alias("_search"),
        F.when(is_valid_buy(), F.col("event_time")).alias("_buy"),
    )
    firsts = events.groupBy(*KEY).agg(F.min("_search").alias("first_search"), F.min("_buy").alias("first_buy"))
    return firsts.where(F.col("first_search") < F.col("first_buy")).select(
        *KEY, "first_search", "first_buy",
        (F.unix_seconds("first_buy") - F.unix_seconds("first_search")).alias("seconds_to_buy"),
    )
