"""Incremental jobs: refresh stored results with new batches of activity.

``refresh_lists`` merges a new batch into the stored search lists and writes a new
snapshot.  ``refresh_by_batch`` applies archive batches one at a time to the stored
search table, writing one table version per batch; after a stop it resumes at the
first batch without a finished version.  ``refresh_from_pending`` does the same with the blocks of
raw messages that the archiving stream leaves in its pending folder.

Usage::

    spark-submit --py-files retarget.zip retarget/plans/incremental.py lists --lists PATH --activity PATH --out PATH
    spark-submit --py-files retarget.zip retarget/plans/incremental.py batches --stored PATH --activity PATH --out PATH
    spark-submit --py-files retarget.zip retarget/plans/incremental.py pending --stored PATH --pending PATH --out PATH
"""

from __future__ import annotations

import argparse
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retarget.config import MB, build_session, size_for_inputs
from retarget.operators.lists import merge_search_lists
from retarget.operators.stored import current_rows, table_versions
from retarget.schema import STORED_COLUMNS
from retarget.sources.messages import parsed_messages
from retarget.sources.paths import commit_folder, folder_bytes, folder_names, path_exists, write_once
from retarget.sources.tables import replace_table

# A version has a file for about so many bytes of the rows that its group shares.
FILE_BYTES = 128 * MB


def refresh_lists(stored_lists: DataFrame, activity: DataFrame, out: str) -> str:
    """Drop stored lists of keys that now bought, append the batch's searches, and
    write the result as a new snapshot (never over the stored lists)."""
    return replace_table(merge_search_lists(stored_lists, activity), out)


def version_path(out: str, batch_id: int) -> str:
    return f"{out}/version={int(batch_id)}"


def refresh_by_batch(spark: SparkSession, stored: DataFrame, activity: DataFrame, out: str, group: int = 7) -> str:
    """Apply every archive batch of ``activity`` in ascending order to the stored
    search table, writing the table after each batch as version ``b`` under
    ``out``; return the location of the final version.

    Each batch deletes the rows of keys that bought in it, then adds its
    unconverted searches.  Versions already committed are kept: the run starts from the newest of
    them with the batches after it, so earlier batches need not be in ``activity`` any more.
    Pending versions are computed ``group`` at a time (``table_versions``), written to
    a folder each, and committed in batch order by renaming each
    version's folder into place, so a stop loses at most one group.  The batch list is the distinct ``batch_id``
    values, one small row per batch.
    """
    last = last_version(spark, out)
    if last is not None:
        activity = activity.where(F.col("batch_id") > last)
    batches = [int(r[0]) for r in activity.select("batch_id").distinct().orderBy("batch_id").collect()]
    if not batches and last is None:
        path = f"{out}/version=initial"
        if not path_exists(spark, path):
            write_once(current_rows(stored).select(*STORED_COLUMNS), path)
        return path
    for at in range(0, len(batches), group):
        base = current_rows(stored) if last is None else spark.read.parquet(version_path(out, last))
        _write_versions(base.select(*STORED_COLUMNS), activity, batches[at:at + group], out)
        last = batches[at:at + group][-1]
    return version_path(out, last)


def last_version(spark: SparkSession, out: str) -> int | None:
    """The newest batch with a committed version."""
    numbers = [name.partition("=")[2] for name in folder_names(spark, out) if name.startswith("version=")]
    return max((int(n) for n in numbers if n != "initial"), default=None)


def refresh_from_pending(spark: SparkSession, stored: DataFrame, pending: str, out: str) -> str:
    """Apply the pending blocks of raw messages to the stored search table, each as one batch;
    return the location of the final version.

    A committed version is the receipt for its block: the next run starts with the blocks
    after it, whether or not the old ones have been cleared away.  Blocks that arrive during
    a run are left for the next one.  Of searches of one key and second in a block the largest product
    id stays, then the largest user name.  Lines that can't be parsed go to ``rejects`` in ``out``."""
    last = last_version(spark, out)
    blocks = {int(name.partition("=")[2]): name for name in folder_names(spark, pending)}
    new = [name for block, name in sorted(blocks.items()) if last is None or block > last]
    if not new:
        return refresh_by_batch(spark, stored, spark.createDataFrame([], "batch_id int"), out)
    lines = spark.read.option("basePath", pending).text([f"{pending}/{name}" for name in new])
    staged = f"{out}/_attempts/parsed-{uuid.uuid4().hex[:12]}"
    parsed_messages(lines).write.partitionBy("batch_id").parquet(staged)
    parsed = spark.read.parquet(staged)
    rejects = f"{out}/rejects/from-{new[0]}"
    if not path_exists(spark, rejects):
        write_once(parsed.where("not accepted").select("value"), rejects, fmt="text")
    events = parsed.where("accepted").withColumn("seq", F.struct("product_id", "username"))
    return refresh_by_batch(spark, stored, events, out)


def _write_versions(base: DataFrame, activity: DataFrame, pending: list[int], out: str) -> None:
    """Compute the rows of all ``pending`` versions once, copy each version's rows out of them, and commit the
    versions in order.  The copies move no rows between tasks; as each has few tasks, they run side by side."""
    spark = activity.sparkSession
    attempt = f"{out}/_attempts/versions-{uuid.uuid4().hex[:12]}"
    table_versions(base, activity.where(F.col("batch_id").isin(pending)), pending).write.parquet(f"{attempt}/rows")
    rows = spark.read.parquet(f"{attempt}/rows")
    files = -(-folder_bytes(spark, f"{attempt}/rows") // FILE_BYTES)

    def copy(b: int) -> None:
        rows.where((F.col("since") <= b) & (F.col("until") > b)).select(*STORED_COLUMNS).coalesce(files).write.parquet(
            f"{attempt}/version={b}")

    with ThreadPoolExecutor() as pool:
        list(pool.map(copy, pending))
    for b in pending:
        commit_folder(spark, f"{attempt}/version={b}", version_path(out, b))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("mode", choices=["lists", "batches", "pending"])
    parser.add_argument("--lists")
    parser.add_argument("--stored")
    parser.add_argument("--activity")
    parser.add_argument("--pending")
    parser.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = build_session("retarget-incremental")
    size_for_inputs(spark, *[x for x in (args.activity, args.pending, args.lists, args.stored) if x])
    if args.mode == "lists":
        refresh_lists(spark.read.parquet(args.lists), spark.read.parquet(args.activity), args.out)
    elif args.mode == "pending":
        refresh_from_pending(spark, spark.read.parquet(args.stored), args.pending, args.out)
    else:
        refresh_by_batch(spark, spark.read.parquet(args.stored), spark.read.parquet(args.activity), args.out)


if __name__ == "__main__":
    main()
