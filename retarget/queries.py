"""Ready-made queries over a data folder.

Each function takes a session and a folder holding the input tables as
``<name>.parquet`` and returns the result as a DataFrame.  Queries that write
tables (jobs, sinks) write under a fresh location of the storage root
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retarget.config import fresh_path, load_table
from retarget.operators import approx, counts, dimensions, lists, quality, stored, targeting, visits
from retarget.operators.recommend import recommend_ads
from retarget.plans.batch_job import publish_views
from retarget.plans.dimension_jobs import legacy_log_job, user_dictionary_job
from retarget.plans.incremental import refresh_by_batch, refresh_lists
from retarget.plans.maintenance import cluster_job, deletion_job, retract_job
from retarget.schema import STORED_COLUMNS
from retarget.sources.activity import write_activity_csv
from retarget.sources.legacy import parse_legacy_lines
from retarget.sources.messages import encode_messages, write_messages

# Parameters of the single-shopper lookups.
LOOKUP_USER = 7
LOOKUP_CATEGORY = 1
LOOKUP_DAY = "2026-02-25"
FEED_COUNTRY = "china"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load_table(spark, root, name)


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return stored.current_rows(_t(spark, root, "stored_searches"))


# Popularity ---------------------------------------------------------------

def purchase_counts(spark: SparkSession, root: str) -> DataFrame:
    """Purchase events per category and product: the table best sellers come from."""
    return counts.purchase_counts(_t(spark, root, "activity"))


def product_purchase_counts(spark: SparkSession, root: str) -> DataFrame:
    """Purchase events per product, over all categories."""
    return counts.product_purchase_counts(_t(spark, root, "activity"))


def popular_products(spark: SparkSession, root: str) -> DataFrame:
    """Each category's four best sellers."""
    return counts.popular_products(counts.purchase_counts(_t(spark, root, "activity")), 4)


def attach_categories(spark: SparkSession, root: str) -> DataFrame:
    """Best sellers labelled with their category names."""
    top = counts.popular_products(counts.purchase_counts(_t(spark, root, "activity")), 4)
    return dimensions.attach_categories(top, _t(spark, root, "categories")).select(
        "category_id", "rank", "product_id", "purchase_count", "category"
    )


def approx_popular_products(spark: SparkSession, root: str) -> DataFrame:
    """Best sellers from bounded heavy-hitter summaries, with estimated counts."""
    return approx.approx_popular_products(_t(spark, root, "activity"), 4)


# Targeting ----------------------------------------------------------------

def select_buys(spark: SparkSession, root: str) -> DataFrame:
    """Purchase rows, projected to shopper, category and product."""
    return targeting.select_buys(_t(spark, root, "activity"))


def select_searches(spark: SparkSession, root: str) -> DataFrame:
    """Search rows with time and user name."""
    return targeting.select_searches(_t(spark, root, "activity"))


def converted_keys(spark: SparkSession, root: str) -> DataFrame:
    """The suppression list: keys with a purchase, with counts and first and last times."""
    return targeting.converted_keys(_t(spark, root, "activity"))


def unconverted_searches(spark: SparkSession, root: str) -> DataFrame:
    """Search events of shoppers who never bought in that category."""
    return targeting.unconverted_searches(_t(spark, root, "activity"))


def unconverted_searches_deduped(spark: SparkSession, root: str) -> DataFrame:
    """Unconverted searches, one per shopper, category and second."""
    return targeting.unconverted_searches_deduped(_t(spark, root, "activity"))


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """All searches collapsed to one per shopper, category and second."""
    return targeting.latest_searches(_t(spark, root, "activity"))


def recent_unconverted_searches(spark: SparkSession, root: str) -> DataFrame:
    """The three newest searches of every shopper and category without a purchase."""
    return targeting.recent_unconverted_searches(_t(spark, root, "activity"), 3)


def recent_unconverted_by_user(spark: SparkSession, root: str) -> DataFrame:
    """The four newest unconverted searches of every shopper, across categories."""
    return targeting.recent_unconverted_by_user(_t(spark, root, "activity"), 4)


def targets_by_country(spark: SparkSession, root: str) -> DataFrame:
    """The three newest unconverted searches of every key whose shopper is in one
    country, for a per-country feed."""
    activity = dimensions.shoppers_of_country(_t(spark, root, "activity"), _t(spark, root, "users"), FEED_COUNTRY)
    return targeting.recent_unconverted_searches(activity, 3).select(
        "user_id", "category_id", "rank", "event_time", "product_id", "username", "seq")


def category_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Per category: shoppers who searched, who bought, and who searched without buying."""
    return targeting.category_conversion(_t(spark, root, "activity"))


def conversion_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per key that searched before buying: first search, first purchase and the
    seconds between them."""
    return targeting.conversion_latency(_t(spark, root, "activity"))


def shopper_visits(spark: SparkSession, root: str) -> DataFrame:
    """Every shopper's visits, with the categories searched but not bought in each."""
    return visits.shopper_visits(_t(spark, root, "activity"))


def next_searched_products(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the four most often searched right after it."""
    return visits.next_searched_products(_t(spark, root, "activity"))


def persistent_searchers(spark: SparkSession, root: str) -> DataFrame:
    """Keys with at least three searches and no purchase."""
    return counts.persistent_searchers(_t(spark, root, "activity"), 3)


def persistent_searchers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Audience size: persistent non-buying searchers per shopper country and category."""
    keys = counts.persistent_searchers(_t(spark, root, "activity"), 3)
    users = _t(spark, root, "users").select("user_id", "country")
    with_country = keys.join(users, "user_id", "left")
    sized = with_country.groupBy("country", "category_id").agg(F.count(F.lit(1)).alias("shoppers"))
    return dimensions.attach_categories(sized, _t(spark, root, "categories")).select(
        "country", "category_id", "category", "shoppers"
    )


def approx_distinct_searchers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct searchers per category, and those without a purchase."""
    return approx.approx_distinct_searchers(_t(spark, root, "activity"))


def serve_ad_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Answers to every ad request: recent unconverted searches or best sellers."""
    return recommend_ads(_t(spark, root, "ad_requests"), _t(spark, root, "activity"))


# Lists ---------------------------------------------------------------------

def search_lists(spark: SparkSession, root: str) -> DataFrame:
    """Every key's searched products, in time order."""
    return lists.search_lists(_t(spark, root, "activity"))


def search_sets(spark: SparkSession, root: str) -> DataFrame:
    """Every key's distinct searched products, ascending."""
    return lists.search_sets(_t(spark, root, "activity"))


def unconverted_search_lists(spark: SparkSession, root: str) -> DataFrame:
    """Searched-product lists of keys without a purchase."""
    return lists.unconverted_search_lists(_t(spark, root, "activity"))


def stored_searches_as_lists(spark: SparkSession, root: str) -> DataFrame:
    """The stored search table in the legacy list shape."""
    return lists.lists_from_rows(_stored(spark, root))


def incremental_list_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Stored lists minus keys that bought, plus the new batch's searches, written
    as a new snapshot."""
    out = refresh_lists(_t(spark, root, "search_lists"), _t(spark, root, "activity"),
                        fresh_path(spark, "search-lists"))
    return spark.read.parquet(out)


# Stored table and lookups ---------------------------------------------------

def current_stored_searches(spark: SparkSession, root: str) -> DataFrame:
    """The stored search table as its keys define it."""
    return _stored(spark, root).select(*STORED_COLUMNS, "batch_id")


def preview_searches(spark: SparkSession, root: str) -> DataFrame:
    """The first 50 stored rows in key order."""
    return stored.preview_searches(_t(spark, root, "stored_searches"), 50)


def recent_by_user_category(spark: SparkSession, root: str) -> DataFrame:
    """Every stored key's three newest searches."""
    return stored.recent_stored_by_key(_t(spark, root, "stored_searches"), 3)


def recent_by_user(spark: SparkSession, root: str) -> DataFrame:
    """Every stored shopper's four newest searches across categories."""
    return stored.recent_stored_by_user(_t(spark, root, "stored_searches"), 4)


def searches_for_user(spark: SparkSession, root: str) -> DataFrame:
    """One shopper's stored searches, flagged for one category."""
    return stored.searches_for_user(_t(spark, root, "stored_searches"), LOOKUP_USER, LOOKUP_CATEGORY)


def searches_on_date(spark: SparkSession, root: str) -> DataFrame:
    """One shopper's stored searches on one day."""
    return stored.searches_on_date(_t(spark, root, "stored_searches"), LOOKUP_USER, LOOKUP_DAY)


def lookup_records_json(spark: SparkSession, root: str) -> DataFrame:
    """Per-key lookup answers as the JSON records the web pages receive."""
    from retarget.functions.text import format_time, json_record
    top = stored.recent_stored_by_key(_t(spark, root, "stored_searches"), 3)
    # The record keys are the names the web pages use.
    record = json_record({
        "userid": F.col("user_id"), "user": F.col("username"), "categoryid": F.col("category_id"),
        "time": format_time(F.col("event_time")), "productid": F.col("product_id"),
    })
    return top.select("user_id", "category_id", "rank", record.alias("record"))


def recent_targets_after_deletions(spark: SparkSession, root: str) -> DataFrame:
    """Three newest stored searches of every key not listed for deletion."""
    kept = stored.drop_deleted_keys(_t(spark, root, "stored_searches"), _t(spark, root, "deletions"))
    return stored.recent_stored_by_key(kept, 3)


def cluster_search_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored table written grouped by shopper and category, newest first."""
    return spark.read.parquet(cluster_job(_t(spark, root, "stored_searches"), fresh_path(spark, "clustered")))


def retract_purchased_targets(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of keys without a purchase, written to a second table."""
    out = retract_job(_t(spark, root, "stored_searches"), _t(spark, root, "activity"),
                      fresh_path(spark, "retracted"))
    return spark.read.parquet(out)


def apply_deletions(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of keys not listed for deletion, written as a new version."""
    out = deletion_job(_t(spark, root, "stored_searches"), _t(spark, root, "deletions"),
                       fresh_path(spark, "after-deletions"))
    return spark.read.parquet(out)


def batch_ad_targets(spark: SparkSession, root: str) -> DataFrame:
    """The batch job: upsert unconverted searches into the stored table and
    replace purchase counts; returns the search table written."""
    paths = publish_views(_t(spark, root, "activity"), _t(spark, root, "stored_searches"),
                          fresh_path(spark, "batch-run"))
    return spark.read.parquet(paths["searches"]).select(*STORED_COLUMNS)


def incremental_batch_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The stored table after applying every archive batch in order."""
    out = refresh_by_batch(spark, _t(spark, root, "stored_searches"), _t(spark, root, "activity"),
                           fresh_path(spark, "refresh"))
    return spark.read.parquet(out).select(*STORED_COLUMNS)


def replayed_batch_local_targets(spark: SparkSession, root: str) -> DataFrame:
    """The search table the live streaming rule leaves after all archive batches,
    computed in one batch pass."""
    return stored.replayed_batch_local_targets(_t(spark, root, "activity"))


# Quality ---------------------------------------------------------------------

def activity_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Events breaking each expectation of the log format."""
    return quality.activity_quality_report(_t(spark, root, "activity"))


def mismatched_category_events(spark: SparkSession, root: str) -> DataFrame:
    """Events whose category disagrees with their product id."""
    return quality.mismatched_category_events(_t(spark, root, "activity"))


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts after each stage of the batch job."""
    return counts.stage_counts(_t(spark, root, "activity"))


def sql_over_activity(spark: SparkSession, root: str) -> DataFrame:
    """The log registered as the ``activity`` view, queried with SQL: events per
    category and action."""
    from retarget.operators.lookups import sql_over_activity as run_sql
    return run_sql(_t(spark, root, "activity"),
                   "SELECT category_id, action, count(*) AS events FROM activity GROUP BY category_id, action")


# Dimensions --------------------------------------------------------------------

def category_from_product(spark: SparkSession, root: str) -> DataFrame:
    """Every product id of the log with the category its prefix encodes."""
    return dimensions.category_from_product(_t(spark, root, "activity"))


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """100,000 product ids per category."""
    return dimensions.product_catalog(_t(spark, root, "categories"))


def attach_users(spark: SparkSession, root: str) -> DataFrame:
    """Events with their dictionary name and country."""
    return dimensions.attach_users(_t(spark, root, "activity"), _t(spark, root, "users"))


def country_activity(spark: SparkSession, root: str) -> DataFrame:
    """Events of one country's shoppers."""
    return dimensions.country_activity(_t(spark, root, "activity"), _t(spark, root, "users"), FEED_COUNTRY)


def extract_usernames(spark: SparkSession, root: str) -> DataFrame:
    """Candidate user names of raw name lines."""
    return dimensions.extract_usernames(_t(spark, root, "name_lines"))


def valid_usernames(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed candidate names."""
    return dimensions.valid_usernames(dimensions.extract_usernames(_t(spark, root, "name_lines")))


def drop_blocklisted(spark: SparkSession, root: str) -> DataFrame:
    """Candidate names without a blocked word."""
    return dimensions.drop_blocklisted(dimensions.extract_usernames(_t(spark, root, "name_lines")),
                                       _t(spark, root, "blocklist"))


def prepare_user_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The user dictionary built from raw name lines, written as a table."""
    out = user_dictionary_job(_t(spark, root, "name_lines"), _t(spark, root, "blocklist"),
                              fresh_path(spark, "users"))
    return spark.read.parquet(out)


# Legacy logs -------------------------------------------------------------------

def legacy_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Older log lines as typed activity rows, written as a log table."""
    out = legacy_log_job(_t(spark, root, "legacy_lines"), fresh_path(spark, "legacy-log"))
    return spark.read.parquet(out)


def legacy_unconverted_search_lists(spark: SparkSession, root: str) -> DataFrame:
    """The legacy list job on older log files."""
    rows = parse_legacy_lines(_t(spark, root, "legacy_lines"))
    return lists.unconverted_search_lists(rows)


def legacy_purchase_counts(spark: SparkSession, root: str) -> DataFrame:
    """Purchases per category and product in the older log files."""
    rows = parse_legacy_lines(_t(spark, root, "legacy_lines"))
    return counts.purchase_counts(rows)


# Export --------------------------------------------------------------------------

def export_activity_csv(spark: SparkSession, root: str) -> DataFrame:
    """The log written as headerless CSV files; returns the lines written."""
    out = write_activity_csv(_t(spark, root, "activity"), fresh_path(spark, "activity-csv"))
    return spark.read.text(out).select(F.col("value").alias("line"))


def encode_activity_messages(spark: SparkSession, root: str) -> DataFrame:
    """Events as topic messages in key and value form, written to a message folder;
    returns the messages written."""
    out = write_messages(encode_messages(_t(spark, root, "activity")), fresh_path(spark, "messages"))
    return spark.read.parquet(out).select("seq", "msg_key", "value")
