"""The product id rule: a category prefix followed by an unpadded index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Id prefix of each category: the category digit three times, and 100 for category 10.
CATEGORY_PREFIXES = {
    1: "111",
    2: "222",
    3: "333",
    4: "444",
    5: "555",
    6: "666",
    7: "777",
    8: "888",
    9: "999",
    10: "100",
}


def category_of_product(product_id: Column) -> Column:
    """The category encoded at the start of a product id's decimal text, else null.

    Arithmetic on the number cannot do this, because the index is unpadded:
    1110 and 11199999 are both category 1.
    """
    head = F.substring(product_id.cast("string"), 1, 3)
    expr = None
    for category, prefix in CATEGORY_PREFIXES.items():
        cond = head == F.lit(prefix)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(None)).cast("bigint")


def category_prefix(category_id: Column) -> Column:
    """The id prefix of a category: its digit three times, ``100`` for category 10."""
    return F.when(category_id == 10, F.lit("100")).otherwise(
        F.repeat(category_id.cast("string"), 3)
    )


def product_id_for(category_id: Column, product_index: Column) -> Column:
    """Build a product id from its category and index."""
    return F.concat(category_prefix(category_id), product_index.cast("string")).cast("bigint")
