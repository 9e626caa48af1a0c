"""Document fingerprints by Order MinHash, which follow the edit distance of texts.

Plain MinHash compares sets and can't see order.  Here the k-mers of words of a text are
numbered by occurrence, so repeats count; random orders pick the smallest ones; and a
tuple of them is hashed in the order that they have in the text.  Two texts agree in a
tuple only if they share its k-mers in the same order.

All of it is DataFrame operations: k-mers become rows, a window within their text numbers
them, and the smallest are plain minima."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDERS = 32
TUPLES = 2 * ORDERS
DIGITS = 4
# A k-mer is one integer: its hash above, its place in the text below.
PLACE = (1 << 30) - 1


def order_fingerprints(texts: DataFrame, key: list[str], text_column: str = "text", width: int = 2) -> DataFrame:
    """``key`` and the ``fingerprint`` of every text: 64 tuples of two k-mers of ``width``
    words, each hashed to four hexadecimal digits.  Each of 32 orders picks one k-mer, which
    is paired with those of the next two orders.

    ``key`` names the rows; equal texts have equal fingerprints, and repeated keys count as
    one text.  The last k-mers of a text, and those of a text with fewer than ``width``
    words, are shorter.  A text without a word (null: empty) has one empty k-mer, so all
    of these are equal.  If ``texts`` is already partitioned by some columns of ``key``,
    nothing is shuffled.
    """
    picks = random.Random(5)
    orders = [picks.getrandbits(34) - (1 << 33) << 30 for _ in range(ORDERS)]
    words = texts.select(*key, F.split(F.btrim(F.coalesce(F.col(text_column), F.lit("")), F.lit(" \t\n\x0b\f\r")), r"\s+").alias("_words"))
    kmers = words.select(*key, F.posexplode(F.transform("_words", lambda w, i: F.xxhash64(
        w, *(F.get("_words", i + k) for k in range(1, width))))).alias("_place", "_kmer"))
    numbered = kmers.withColumn("_number", F.row_number().over(
        Window.partitionBy("_kmer", *key).orderBy("_place")))
    value = F.xxhash64("_kmer", "_number").bitwiseAND(F.lit(~PLACE)).bitwiseOR(F.col("_place").cast("long"))
    # Reversing some bits of all hashes puts them in another random order.
    smallest = numbered.withColumn("_value", value).groupBy(*key).agg(
        *(F.min(F.col("_value").bitwiseXOR(F.lit(order))).alias(f"_{i}") for i, order in enumerate(orders)))

    def pair(i: int, k: int) -> Column:
        one, other = (F.col(f"_{x % ORDERS}").bitwiseXOR(F.lit(orders[x % ORDERS])) for x in (i, i + k))
        first = one.bitwiseAND(F.lit(PLACE)) <= other.bitwiseAND(F.lit(PLACE))
        one, other = one.bitwiseAND(F.lit(~PLACE)), other.bitwiseAND(F.lit(~PLACE))
        return F.right(F.hex(F.xxhash64(F.when(first, one).otherwise(other), F.when(first, other).otherwise(one))
                             .bitwiseOR(F.lit(-1 << 63))), F.lit(DIGITS))

    return smallest.select(*key, F.concat(*(pair(i, k) for k in (1, 2) for i in range(ORDERS))).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal tuples of two fingerprints, from 0 to 1."""
    places = F.array(*(F.lit(i * DIGITS + 1) for i in range(TUPLES)))
    return F.size(F.filter(places, lambda i: F.substr(one, i, F.lit(DIGITS)) == F.substr(other, i, F.lit(DIGITS)))) / TUPLES
