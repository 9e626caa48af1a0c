"""Generated inputs for the id-prefix rule and CSV quoting, checked against plain
Python statements of the rules."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retarget.functions.products import CATEGORY_PREFIXES, category_of_product
from retarget.functions.text import csv_field

PREFIX_TO_CATEGORY = {v: k for k, v in CATEGORY_PREFIXES.items()}
ASCII_SPACE = " \t\n\x0b\x0c\r"


def _category(pid):
    return PREFIX_TO_CATEGORY.get(str(pid)[:3]) if pid is not None else None


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-10**12, 10**12),
                          st.builds(lambda c, i: int(CATEGORY_PREFIXES[c] + str(i)),
                                    st.integers(1, 10), st.integers(0, 99_999))), min_size=1, max_size=60))
def test_category_prefix_rule(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "product_id long")
    got = [r.c for r in df.select(category_of_product(F.col("product_id")).alias("c")).collect()]
    assert got == [_category(i) for i in ids]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab,"\t ;é\n')), max_size=8)),
                min_size=1, max_size=40))
def test_csv_fields_parse_back(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    fields = [r.f for r in df.select(csv_field(F.col("v")).alias("f")).collect()]
    for value, field in zip(values, fields):
        needs = value is not None and (any(ch in value for ch in ',"\r\n')
                                       or (value and (value[0] in ASCII_SPACE or value[-1] in ASCII_SPACE)))
        assert field.startswith('"') == bool(needs)
        parsed = next(csv.reader(io.StringIO(field))) if field else [""]
        assert parsed == [value or ""]
