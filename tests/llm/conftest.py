"""A made-up corpus for the tests: random words, with every odd row a table may hold."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, node long, label string"


def prose(seed: int, words: int) -> str:
    """Random words in sentences; equal for equal seeds."""
    pick = random.Random(seed)
    out = ["".join(pick.choices("abcdefghijklmnoprstuvw", k=pick.randint(3, 9))) for _ in range(words)]
    return " ".join(w.capitalize() if i % 9 == 0 else w + "." if i % 9 == 8 else w for i, w in enumerate(out))


def frame(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple]) -> DataFrame:
    """Documents with columns whose names operators may use inside."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame(
        [(i, t, "en" if (i or 0) % 2 else None, f"s{i % 3}" if i else None, len(t or ""), 7, None, "x") for i, t in rows], SCHEMA)


ODD = [(None, None), (None, "no id"), (1, None), (2, ""), (3, "   \n\t "), (4, "one"), (4, "one"), (5, "ÄÖ–ü “x” 東京 \U0001f600"),
       (6, "a " * 5000), (7, prose(1, 20_000)), (8, "x" * 100_000), (9, prose(2, 120)), (9, prose(3, 120))]


@pytest.fixture(scope="session")
def odd(spark: SparkSession) -> DataFrame:
    return frame(spark, ODD)


@pytest.fixture(scope="session")
def none(odd: DataFrame) -> DataFrame:
    return odd.where("false")
