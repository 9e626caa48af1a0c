"""Idempotent micro-batch writes and the readers that resolve them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from retarget.operators.targeting import latest_per_key
from retarget.sources.paths import folder_names, path_exists, streaming_query, write_once

BATCH_COLUMN = "batch_id"
# At one micro-batch a second, a fold every two minutes.
BATCHES_IN_ERA = 120


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch as partition ``batch_id=N`` of ``path``, exactly once.

    A micro-batch replayed after a failure carries the same data, so when its
    partition was already committed the replay writes nothing; a failed attempt
    leaves only an ignored ``_attempts`` folder.  A partition that another query wrote,
    as with a new checkpoint over old output, raises an error.
    """
    write_once(df, f"{path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}", fmt, owner=streaming_query(df.sparkSession))


def write_change(df: DataFrame, path: str, batch_id: int, fold: Callable[[DataFrame], DataFrame],
                 every: int | None = None) -> None:
    """Write one micro-batch of a change table, exactly once.

    ``every`` micro-batches (``BATCHES_IN_ERA`` by default) make an era.  The first one of an era folds all before it into one
    table: ``fold`` takes their rows, with their ``batch_id``, and returns those that still count.  So
    readers meet one folded table and the folders of two eras at most, however long the stream runs.
    Folded folders stay for readers that have begun."""
    spark, path, era = df.sparkSession, path.rstrip("/"), batch_id // (every or BATCHES_IN_ERA)
    last = f"{path}/folded/{era - 1:012d}"
    if era and not path_exists(spark, last) and folder_names(spark, f"{path}/changes"):
        write_once(fold(read_change_rows(spark, path)), last, owner=streaming_query(spark))
    write_batch(df, f"{path}/changes/{era:012d}", batch_id)


def read_change_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a change table that its last fold left, and those written since, with the
    ``batch_id`` of each."""
    folded, eras = (folder_names(spark, f"{path}/{part}") for part in ("folded", "changes"))
    parts = [spark.read.parquet(f"{path}/folded/{folded[-1]}")] if folded else []
    parts += [spark.read.parquet(f"{path}/changes/{era}") for era in eras if not folded or era > folded[-1]]
    return reduce(DataFrame.unionByName, parts)


def newest_changes(key: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """A fold for tables in which a key's newest change replaces all before it."""
    return lambda rows: latest_per_key(rows, key, (BATCH_COLUMN,))


def read_changes(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame:
    """A change table (one row per changed key per micro-batch) resolved to the
    latest row of each key."""
    return newest_changes(key)(read_change_rows(spark, path)).drop(BATCH_COLUMN)


@contextmanager
def state_partitions(spark: SparkSession, n: int) -> Iterator[None]:
    """Start streaming queries inside this block with ``n`` shuffle (and state)
    partitions.  A query copies the session's settings when it starts and keeps its
    state partitioning in its checkpoint, so the session's own value is restored
    afterwards; size ``n`` to the state, not to one micro-batch."""
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)
