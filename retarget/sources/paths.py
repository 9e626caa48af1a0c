"""File-system helpers for writes that must happen exactly once.

A retried task, micro-batch or job step must neither duplicate nor lose output,
and no job deletes output it did not make in the same run.  ``write_once`` writes
each attempt to its own folder under ``_attempts`` (which Spark's readers skip,
as they skip every name starting with ``_``) and commits it by renaming it into
place; when the target already exists, an earlier attempt committed it and the
write is skipped.  Replays therefore leave committed output untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system API."""
    p, fs = _fs(spark, path)
    return fs.exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The committed folders in ``path``, sorted; none if it does not exist."""
    p, fs = _fs(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()] if fs.exists(p) else []
    return sorted(name for name in names if not name.startswith(("_", ".")))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files in a folder."""
    p, fs = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def streaming_query(spark: SparkSession) -> str | None:
    """The id of the streaming query whose micro-batch runs, which its checkpoint keeps
    over restarts; null outside of one."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def write_once(df: DataFrame, target: str, fmt: str = "parquet", partition_by: str | None = None,
               owner: str | None = None, **options) -> bool:
    """Write ``df`` to the folder ``target`` unless an earlier attempt already
    committed it; return whether this call wrote it.

    ``owner`` names the writer, such as a streaming query, whose replays are skipped.  A
    target that exists otherwise raises an error instead of losing ``df``."""
    spark = df.sparkSession
    mark = f"_owner-{owner}"
    if path_exists(spark, target):
        if not owner:
            raise FileExistsError(f"{target} is already written")
        if not path_exists(spark, f"{target}/{mark}"):
            raise FileExistsError(f"{target} holds the output of another query; use a new output folder "
                                  "or the checkpoint that belongs to it")
        return False
    parent, name = target.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_attempts/{name}-{uuid.uuid4().hex[:12]}"
    writer = df.write.format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(staging)
    if owner:
        path, files = _fs(spark, f"{staging}/{mark}")
        files.create(path).close()
    src, fs = _fs(spark, staging)
    dst, _ = _fs(spark, target)
    if not fs.rename(src, dst) and not fs.exists(dst):
        raise OSError(f"could not commit {staging} to {target}")
    return True


def commit_folder(spark: SparkSession, source: str, target: str) -> bool:
    """Move a finished folder into place unless ``target`` is already committed;
    return whether this call moved it."""
    if path_exists(spark, target):
        return False
    src, fs = _fs(spark, source)
    dst, _ = _fs(spark, target)
    if not fs.rename(src, dst) and not fs.exists(dst):
        raise OSError(f"could not commit {source} to {target}")
    return True
