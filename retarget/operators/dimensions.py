"""Dimensions: users, categories, the product catalogue and user-name preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retarget.config import storage_root
from retarget.functions.events import one_per_event
from retarget.functions.names import ascii_lower, is_well_formed_name, second_token
from retarget.functions.products import category_of_product, product_id_for



def attach_users(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Each event (one row per ``seq``) with the dictionary name and country of its
    user id; both are null for an unknown or null id.  The event's own user name
    is kept unchanged beside the dictionary name."""
    events = one_per_event(activity.select("seq", "user_id", "username"))
    dictionary = users.select("user_id", F.col("username").alias("dict_username"), "country")
    return events.join(dictionary, "user_id", "left").select(
        "seq", "user_id", "username", "dict_username", "country"
    )


def country_activity(activity: DataFrame, users: DataFrame, country: str) -> DataFrame:
    """Events of the shoppers of one country, as a per-country traffic feed.  Other
    countries' events go before copies are removed."""
    members = users.where(F.col("country") == F.lit(country)).select(
        "user_id", F.col("username").alias("dict_username")
    )
    events = one_per_event(shoppers_of_country(
        activity.select("seq", "event_time", "user_id", "product_id", "category_id", "action"), users, country))
    return events.join(members, "user_id", "inner").select(
        "seq", "event_time", "user_id", "dict_username", "product_id", "category_id", "action"
    )


def shoppers_of_country(rows: DataFrame, users: DataFrame, country: str) -> DataFrame:
    """Rows whose shopper belongs to ``country`` in the user table (a semi join on
    the filtered user table, which is usually small enough to broadcast)."""
    members = users.where(F.col("country") == F.lit(country)).select("user_id")
    return rows.join(members, "user_id", "left_semi")


def attach_categories(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the category label; ids the category table lacks get null.  The label
    table is a small dimension, which the planner broadcasts by its size."""
    return df.join(categories.select("category_id", "category"), "category_id", "left")


def category_from_product(activity: DataFrame) -> DataFrame:
    """Each distinct product id of the log with the category its prefix encodes."""
    products = activity.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return products.select("product_id", category_of_product(F.col("product_id")).alias("category_id"))


def product_catalog(categories: DataFrame, items: int = 100_000, chunk: int = 10_000) -> DataFrame:
    """The catalogue: ``items`` product ids per category, each built from the
    category's prefix and an unpadded index.

    Ids are generated in two levels, chunks first and then indexes within a chunk,
    with the chunks spread over tasks, so no single task generates a category.
    """
    n_chunks = -(-items // chunk)
    chunks = categories.select(
        "category_id", "category", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("_chunk")
    ).repartition("category_id", "_chunk")
    start = F.col("_chunk") * F.lit(chunk)
    stop = F.least(start + F.lit(chunk), F.lit(items)) - F.lit(1)
    rows = chunks.select(
        "category_id", "category", F.explode(F.sequence(start, stop)).alias("_index")
    )
    return rows.select(
        F.col("category_id").cast("bigint").alias("category_id"),
        F.col("_index").cast("bigint").alias("product_index"),
        product_id_for(F.col("category_id"), F.col("_index")).alias("product_id"),
        "category",
    )


def extract_usernames(lines: DataFrame) -> DataFrame:
    """The candidate name of each raw line: its second token, ASCII lower-cased.
    Lines with fewer than two tokens give no row; repeats stay."""
    name = ascii_lower(second_token(F.col("value")))
    return lines.select("line_no", name.alias("username")).where(F.col("username").isNotNull())


def valid_usernames(names: DataFrame) -> DataFrame:
    """Keep well-formed names: ASCII letters and digits, starting with a letter,
    not one repeated character."""
    return names.where(is_well_formed_name(F.col("username")))


def _blocked_words(blocklist: DataFrame) -> DataFrame:
    return blocklist.select(ascii_lower(F.col("word")).alias("word")).distinct()


def drop_blocklisted(names: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Remove names that equal or contain a blocked word, both in lower case.

    Each distinct name is cut into its substrings of the blocked words' lengths, which
    are joined to the words, so a long list costs no more per name than a short one.
    Empty words block nothing.
    """
    words = _blocked_words(blocklist).where(F.length("word") > 0)
    lengths = words.agg(F.collect_set(F.length("word")).alias("_lengths"))
    size = F.length("username")
    pieces = names.select("username").distinct().join(F.broadcast(lengths)).select("username", F.explode(F.flatten(
        F.transform(F.filter("_lengths", lambda n: n <= size), lambda n: F.transform(
            F.sequence(F.lit(1), size - n + 1), lambda at: F.substring("username", at, n))))).alias("word"))
    blocked = pieces.join(words, "word", "left_semi").select("username").distinct()
    return names.join(blocked, "username", "left_anti").select(names.columns)


def distinct_usernames(names: DataFrame) -> DataFrame:
    """Each name once."""
    return names.select("username").distinct()


def assign_user_ids(names: DataFrame, limit: int | None = 50_000) -> DataFrame:
    """Number distinct names from 1 in code-point order, without gaps, keeping ids
    up to ``limit`` (all, if ``None``).

    Names are range-partitioned and sorted, each task numbers its own rows, and a
    running sum of the per-task counts (one small row per task) offsets them, so
    no step sees all names.  The sorted names are checkpointed first, which fixes
    each task's rows and cuts the lineage before they are numbered.
    """
    storage_root(names.sparkSession)
    ranged = names.select("username").distinct().repartitionByRange("username").sortWithinPartitions(
        "username"
    ).select(
        "username",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint()
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.select(
        "_part", "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    numbered = ranged.join(F.broadcast(offsets), "_part").select(
        (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_mid") - F.col("_first") + F.lit(1))
        .cast("bigint").alias("user_id"),
        "username",
    )
    return numbered if limit is None else numbered.where(F.col("user_id") <= F.lit(limit))


def prepare_user_dictionary(lines: DataFrame, blocklist: DataFrame, limit: int | None = 50_000) -> DataFrame:
    """Raw name lines to the user dictionary: extract, validate, drop blocked names,
    deduplicate, and number from 1."""
    names = drop_blocklisted(valid_usernames(extract_usernames(lines)), blocklist)
    return assign_user_ids(names, limit)
