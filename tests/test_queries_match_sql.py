"""Every query with reference SQL returns the same rows as DuckDB running it.

Runs on the small scale and on the folder of odd rows (nulls, repeated rows and
repeated keys)."""

from __future__ import annotations

import pytest

from retarget import queries, sql
from tests.conftest import data_dir, duck_connection, duck_rows, spark_rows

# Queries whose reference SQL is named for what it computes rather than the query.
QUERIES = {name: getattr(queries, name) for name in sql.available() if hasattr(queries, name)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, folder, name):
    root = data_dir(folder)
    df = QUERIES[name](spark, root)
    con = duck_connection(root)
    names, expected = duck_rows(con, sql.load(name))
    assert df.columns == names
    got = spark_rows(df)
    assert got == expected, (
        f"{name}: {sum(got.values())} rows vs {sum(expected.values())}; "
        f"extra {list((got - expected).items())[:3]} missing {list((expected - got).items())[:3]}"
    )
