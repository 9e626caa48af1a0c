"""User names, the product catalogue and the category rule."""

from __future__ import annotations

from pyspark.sql import functions as F

from retarget.operators import dimensions
from retarget.operators.dimensions import assign_user_ids, drop_blocklisted, extract_usernames, valid_usernames

# Made-up raw name lines: one rule rejects each of the later ones.
NAME_LINES = ["a Alice", "b alice", "c\tBob7  extra", "  l Zed", "onlyone", "d aaaa", "e z", "f 9lives",
              "g with_us", "k café", "h darn", "i xdarnx", "j heckler", "", "m DARNED"]


def _lines(spark):
    return spark.createDataFrame(list(enumerate(NAME_LINES, 1)), "line_no long, value string")


def _blocklist(spark):
    return spark.createDataFrame([("darn",), ("Heck",), ("heck",)], "word string")


def test_extract_and_validate(spark):
    names = {r.line_no: r.username for r in extract_usernames(_lines(spark)).collect()}
    assert names[1] == "alice" and names[3] == "bob7" and names[4] == "zed" and names[10] == "café"
    assert 5 not in names and 14 not in names
    valid = sorted(r.username for r in valid_usernames(extract_usernames(_lines(spark))).collect())
    assert valid == ["alice", "alice", "bob7", "darn", "darned", "heckler", "xdarnx", "zed"]


def test_blocklist_paths_agree(spark):
    names = extract_usernames(_lines(spark))
    kept = sorted(r.username for r in drop_blocklisted(names, _blocklist(spark)).collect())
    assert "darn" not in kept and "xdarnx" not in kept and "heckler" not in kept and "darned" not in kept
    longer = _blocklist(spark).union(spark.createDataFrame([("",), (None,), *((f"unused{i}",) for i in range(200))], "word string"))
    assert sorted(r.username for r in drop_blocklisted(names, longer).collect()) == kept


def test_user_dictionary(spark):
    users = dimensions.prepare_user_dictionary(_lines(spark), _blocklist(spark))
    assert sorted(tuple(r) for r in users.collect()) == [(1, "alice"), (2, "bob7"), (3, "zed")]


def test_numbering_is_dense_and_ordered(spark):
    names = spark.range(5000).select(F.concat(F.lit("n"), F.sha1(F.col("id").cast("string"))).alias("username"))
    expected = list(enumerate(sorted(r.username for r in names.collect()), 1))
    spread = sorted(tuple(r) for r in assign_user_ids(names.repartition(7), None).collect())
    assert spread == expected
    limited = sorted(tuple(r) for r in assign_user_ids(names.repartition(5), 1234).collect())
    assert limited == expected[:1234]


def test_catalogue_prefixes_recover_categories(spark):
    cats = spark.createDataFrame([(c, f"c{c}") for c in range(1, 11)], "category_id long, category string")
    catalogue = dimensions.product_catalog(cats)
    stats = catalogue.agg(F.count("*"), F.countDistinct("product_id"), F.min("product_id"), F.max("product_id")).first()
    assert tuple(stats) == (1_000_000, 1_000_000, 1000, 99999999)
    recovered = dimensions.category_from_product(catalogue.select("product_id"))
    wrong = catalogue.join(recovered.withColumnRenamed("category_id", "got"), "product_id") \
        .where(F.col("got").isNull() | (F.col("got") != F.col("category_id")))
    assert wrong.count() == 0
