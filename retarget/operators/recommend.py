"""Answer ad requests: recent unconverted searches, else the category's best sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retarget.functions.events import is_valid_buy, is_valid_search
from retarget.operators.counts import popular_products, purchase_counts
from retarget.operators.targeting import recent_unconverted_searches
from retarget.schema import KEY

RESULT_COLUMNS = ["request_id", "rank", "product_id", "source"]


def recommend_ads(requests: DataFrame, activity: DataFrame, per_category: int = 3,
                  per_user: int = 4, best_sellers: int = 4) -> DataFrame:
    """Rows to show for every request, ranked from 1 within a request.

    A request with a category gets nothing if the shopper bought there, else the
    shopper's newest unconverted searches in it (``recent``), else the category's
    best sellers (``popular``).  A request without a category gets the shopper's
    newest unconverted searches across categories.

    Every answer table is bounded per key (``per_category`` rows per key,
    ``per_user`` per shopper, ``best_sellers`` per category), so the joins with
    the requests never multiply a frequent shopper's requests by their history.  Both
    rankings come from one table of each key's newest unconverted searches.
    """
    newest = recent_unconverted_searches(activity, max(per_category, per_user))
    of_user = Window.partitionBy("user_id").orderBy(F.col("event_time").desc(), "category_id")
    # A search answers requests for its category and, with a null category, for its shopper.
    answers = newest.withColumn("user_rank", F.row_number().over(of_user)).select(
        "user_id", "product_id", F.explode(F.array(
            F.struct("category_id", "rank", (F.col("rank") <= per_category).alias("shown")),
            F.struct(F.lit(None).cast("bigint").alias("category_id"), F.col("user_rank").alias("rank"),
                     (F.col("user_rank") <= per_user).alias("shown")))).alias("a"),
    ).where("a.shown").select("user_id", "product_id", F.col("a.category_id").alias("for_category"), "a.rank")
    asked = requests.select("request_id", *KEY)
    recent = asked.join(answers, (asked["user_id"] == answers["user_id"])
                        & asked["category_id"].eqNullSafe(answers["for_category"])).select(
        "request_id", "rank", "product_id", F.lit("recent").alias("source"))

    # Best sellers are for shoppers who neither searched nor bought in the category.
    active = activity.where(is_valid_search() | is_valid_buy()).select(*KEY).distinct()
    popular = popular_products(purchase_counts(activity), best_sellers)
    return recent.unionByName(
        asked.join(active, KEY, "left_anti").join(popular, "category_id").select(
            "request_id", "rank", "product_id", F.lit("popular").alias("source")))
