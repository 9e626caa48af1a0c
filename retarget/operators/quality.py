"""Data-quality checks on the activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retarget.functions.events import one_per_event, whole_days_since
from retarget.functions.products import category_of_product
from retarget.schema import BUY, SEARCH

QUALITY_CHECKS = [
    "repeated_row",
    "null_user",
    "null_category",
    "null_product",
    "null_action",
    "null_username",
    "unknown_action",
    "category_out_of_range",
    "category_mismatch",
    "late_arrival",
]


def _category_disagrees():
    expected = category_of_product(F.col("product_id"))
    return F.col("product_id").isNotNull() & (
        F.col("category_id").isNull() | expected.isNull() | (expected != F.col("category_id"))
    )


def activity_quality_report(activity: DataFrame, first_day: str = "2026-03-01 00:00:00",
                            max_category: int = 10) -> DataFrame:
    """One row per check with the number of events (distinct ``seq``) breaking it.

    ``late_arrival`` counts events whose archive batch is later than the whole days
    from ``first_day`` to the event.  All checks are computed in one aggregation
    over the de-duplicated events and unpivoted to rows.
    """
    category = F.col("category_id")
    failed = {
        "null_user": F.col("user_id").isNull(),
        "null_category": category.isNull(),
        "null_product": F.col("product_id").isNull(),
        "null_action": F.col("action").isNull(),
        "null_username": F.col("username").isNull(),
        "unknown_action": F.col("action").isNotNull() & ~F.col("action").isin(SEARCH, BUY),
        "category_out_of_range": category.isNotNull() & ((category < 1) | (category > max_category)),
        "category_mismatch": _category_disagrees() & category.isNotNull(),
        "late_arrival": F.col("batch_id") > whole_days_since(F.col("event_time"), first_day),
    }
    # Each row carries its failed checks as bits of one int, so removing copies
    # shuffles twelve bytes per row rather than the whole row.
    mask = sum(F.coalesce(cond, F.lit(False)).cast("int") * F.lit(1 << i)
               for i, cond in enumerate(failed.values()))
    per_seq = activity.select("seq", mask.alias("_mask")).groupBy("seq").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("_mask").alias("_mask")
    )
    counts = per_seq.agg(
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_row"),
        *[F.count_if(F.col("_mask").bitwiseAND(F.lit(1 << i)) != 0).alias(name)
          for i, name in enumerate(failed)],
    )
    pairs = []
    for name in QUALITY_CHECKS:
        pairs += [F.lit(name), F.coalesce(F.col(name), F.lit(0)).cast("bigint")]
    return counts.select(F.stack(F.lit(len(QUALITY_CHECKS)), *pairs).alias("check", "event_count"))


def mismatched_category_events(activity: DataFrame) -> DataFrame:
    """Events (one per ``seq``) whose category is missing or disagrees with the
    category encoded in the product id."""
    events = one_per_event(
        activity.where(_category_disagrees()).select("seq", "product_id", "category_id", "action")
    )
    return events.select(
        "seq", "product_id", "category_id",
        category_of_product(F.col("product_id")).alias("expected_category_id"), "action",
    )
