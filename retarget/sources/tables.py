"""Stored result tables on Parquet.

Tables are never overwritten while a plan may still read them: every run writes new
folders and leaves the old ones as they are.

* ``upsert_table`` writes a new version of a keyed table.  Rows lie in buckets of their
  key and each version lists the folder of every bucket, so a version shares the
  buckets that its batch did not touch with the one before.
* ``delete_keys`` writes only the keys to delete; readers leave their rows out, and a bucket
  loses them for good when it is next written.
* ``read_table`` reads the newest version, or an earlier one.
* ``replace_table`` writes a whole new snapshot.
* ``cluster_table`` lays rows out for lookups: one key's rows together, sorted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from retarget.operators.stored import upsert
from retarget.sources.paths import folder_names, path_exists, streaming_query, write_once

BATCH = "batch_id="


def table_versions(spark: SparkSession, path: str) -> list[int]:
    """The batch ids that wrote the table at ``path``, ascending."""
    return sorted(int(name.partition("=")[2]) for name in folder_names(spark, f"{path}/versions"))


def _buckets(spark: SparkSession, path: str, version: int) -> tuple[dict[int, str | None], StructType]:
    """The folder of each bucket (none if it is empty), and the columns of the table."""
    rows = spark.read.parquet(f"{path}/versions/{BATCH}{version}").collect()
    return {r.bucket: r.folder for r in rows}, StructType.fromJson(json.loads(rows[0].columns))


def _read_buckets(spark: SparkSession, path: str, folders: Iterable[str | None], schema: StructType, version: int) -> DataFrame:
    """The rows in ``folders`` without those that later deletions up to ``version`` took."""
    found = [f"{path}/data/{folder}" for folder in folders if folder]
    if not found:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema, StructField("_written", LongType())])).parquet(*found)
    for name in folder_names(spark, f"{path}/deleted"):
        batch = int(name.removeprefix(BATCH))
        if batch <= version:
            keys = spark.read.parquet(f"{path}/deleted/{name}")
            same = reduce(Column.__and__, (rows[c] == keys[c] for c in keys.columns))
            rows = rows.join(keys, same & (rows["_written"] < F.lit(batch)), "left_anti")
    return rows.select(*schema.names)


def _commit(spark: SparkSession, path: str, batch_id: int, folders: dict[int, str | None], schema: StructType) -> None:
    manifest = spark.createDataFrame([(b, folder, schema.json()) for b, folder in folders.items()],
                                     "bucket int, folder string, columns string")
    write_once(manifest.coalesce(1), f"{path}/versions/{BATCH}{int(batch_id)}", owner=streaming_query(spark))


def _is_replay(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether the running streaming query wrote this batch already; any other use of an
    id that is not new is an error."""
    query, versions = streaming_query(spark), table_versions(spark, path)
    if query and path_exists(spark, f"{path}/versions/{BATCH}{int(batch_id)}/_owner-{query}"):
        return True
    if versions and batch_id <= versions[-1]:
        raise FileExistsError(f"batch {batch_id} is not newer than batch {versions[-1]} of {path}")
    return False


def upsert_table(df: DataFrame, path: str, key: Sequence[str], batch_id: int, buckets: int = 64,
                 index: Sequence[str] = ()) -> list[int]:
    """Write ``df``, one row per ``key``, as batch ``batch_id`` of the table at ``path``: its rows
    replace those of equal keys.  Only the buckets that hold one of its keys are written anew; their
    numbers are returned.

    Batch ids must grow.  An id that is used already raises an error, unless it is a replay
    by the streaming query that wrote it, which changes nothing.  ``buckets`` counts when the table
    is new: choose it so that a bucket takes a few hundred megabytes.  Columns in ``index`` get Bloom
    filters, so that lookups by their values skip the row groups without them."""
    spark, path = df.sparkSession, path.rstrip("/")
    if _is_replay(spark, path, batch_id):
        return []
    versions = table_versions(spark, path)
    folders, schema = _buckets(spark, path, versions[-1]) if versions else (dict.fromkeys(range(buckets)), df.schema)
    attempt = f"{batch_id}-{uuid.uuid4().hex[:12]}"
    number = F.pmod(F.xxhash64(*key), F.lit(len(folders))).cast("int")
    new_rows = f"{path}/_attempts/{attempt}"
    df.select(*schema.names).withColumn("_bucket", number).write.parquet(new_rows)
    new = spark.read.parquet(new_rows)
    touched = sorted(r[0] for r in new.select("_bucket").distinct().collect())
    if touched:
        old = _read_buckets(spark, path, [folders[b] for b in touched], schema, batch_id)
        rows = upsert(old, new.drop("_bucket"), key).withColumns({"_written": F.lit(int(batch_id)).cast("long"), "_bucket": number})
        filters = {f"parquet.bloom.filter.enabled#{c}": "true" for c in index} | {"parquet.bloom.filter.adaptive.enabled": "true"}
        rows.hint("rebalance", "_bucket").write.options(**filters).partitionBy("_bucket").parquet(f"{path}/data/{attempt}")
    _commit(spark, path, batch_id, folders | {b: f"{attempt}/_bucket={b}" for b in touched}, schema)
    return touched


def delete_keys(keys: DataFrame, path: str, batch_id: int) -> None:
    """Delete the rows that equal a row of ``keys`` in all its columns, as batch ``batch_id``.  Only
    the keys are written.  A null matches nothing, and rows written by later batches stay."""
    spark, path = keys.sparkSession, path.rstrip("/")
    if _is_replay(spark, path, batch_id):
        return
    folders, schema = _buckets(spark, path, table_versions(spark, path)[-1])
    target = f"{path}/deleted/{BATCH}{int(batch_id)}"
    # A run that stopped before its version was committed has left the same keys.
    if not path_exists(spark, target):
        write_once(keys.dropna().distinct(), target, owner=streaming_query(spark))
    _commit(spark, path, batch_id, folders, schema)


def read_table(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table at ``path`` after its newest batch, or after batch ``version``."""
    path = path.rstrip("/")
    version = table_versions(spark, path)[-1] if version is None else version
    folders, schema = _buckets(spark, path, version)
    return _read_buckets(spark, path, folders.values(), schema, version)


def replace_table(df: DataFrame, new_path: str) -> str:
    """Write ``df`` as a new snapshot directory; refuses to write over an existing one."""
    df.write.mode("errorifexists").parquet(new_path)
    return new_path


def cluster_table(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows grouped by ``key`` into range partitions and sorted by key then
    ``order`` within each, so a written file holds whole keys in lookup order and
    Parquet statistics let lookups skip row groups."""
    return df.repartitionByRange(*key).sortWithinPartitions(*key, *order)


def write_clustered(df: DataFrame, path: str, key: Sequence[str], order: Sequence[Column]) -> str:
    return replace_table(cluster_table(df, key, order), path)
