"""The batch retargeting job.

From the activity archive it stores every unconverted search in the search table
(upserting by shopper, category and second) and replaces the purchase count table.
Results go to new directories under the output location, never over a table that
is being read, and the search table is laid out for lookups: one key's rows
together, newest first.

Usage::

    spark-submit --py-files retarget.zip retarget/plans/batch_job.py --activity PATH [--format parquet|csv|archive]
                 [--stored PATH] --out PATH
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retarget.config import build_session, size_for_inputs
from retarget.operators.counts import purchase_counts
from retarget.operators.stored import current_rows, upsert
from retarget.operators.targeting import drop_converted, latest_per_key, unconverted_searches_deduped
from retarget.schema import KEY, LINE_FIELDS, SEARCH, SEARCH_KEY, STORED_COLUMNS
from retarget.sources.activity import parsed_activity_csv
from retarget.sources.paths import commit_folder, path_exists
from retarget.sources.tables import replace_table, upsert_table, write_clustered

def search_table_after_run(activity: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The stored search table after the run: every new unconverted search (one per
    key and second), plus existing rows whose key and second got no new row.
    Existing rows of buyers stay, as in the live job."""
    new_rows = unconverted_searches_deduped(activity).select(*STORED_COLUMNS)
    if stored is None:
        return new_rows
    return upsert(current_rows(stored).select(*STORED_COLUMNS), new_rows)

def publish_views(activity: DataFrame, stored: DataFrame | None, out: str) -> dict[str, str]:
    """Run the batch job and write ``searches`` and ``purchase_counts`` under ``out``."""
    paths = {"searches": f"{out}/searches", "purchase_counts": f"{out}/purchase_counts"}
    write_clustered(search_table_after_run(activity, stored), paths["searches"], KEY, [F.col("event_time").desc()])
    replace_table(purchase_counts(activity), paths["purchase_counts"])
    return paths

def archive_targets(events: DataFrame) -> DataFrame:
    """Unconverted searches of archived lines (which carry no arrival order): one
    per key and second, the largest product id then the largest user name winning."""
    searches = events.where(F.col("action") == F.lit(SEARCH)).select(*STORED_COLUMNS)
    collapsed = latest_per_key(searches, SEARCH_KEY, ("product_id", "username"))
    return drop_converted(collapsed, events).select(*STORED_COLUMNS)

def run_archive_job(spark: SparkSession, archive: str, out: str, glob: str | None = None,
                    stored: DataFrame | None = None) -> dict[str, str]:
    """The batch job on the raw archive: parse archived lines with the declared
    schema, set unparseable lines aside, and write the search and count tables; rows of
    ``stored`` without a new search of their key and second stay.

    The text is parsed once into a typed staging table, which all results read.  Results
    move into ``out`` when all are written: a stopped run leaves only an ignored
    ``_attempts`` folder and can be repeated.
    """
    names = ("rejects", "searches", "purchase_counts")
    if any(path_exists(spark, f"{out}/{name}") for name in names):
        raise FileExistsError(f"{out} already holds results")
    attempt = f"{out}/_attempts/{uuid.uuid4().hex[:12]}"
    replace_table(parsed_activity_csv(spark, archive, glob), f"{attempt}/parsed")
    parsed = spark.read.parquet(f"{attempt}/parsed")
    events = parsed.where("accepted").select(*LINE_FIELDS)
    parsed.where("not accepted").select("value").write.text(f"{attempt}/rejects")
    searches = archive_targets(events)
    if stored is not None:
        searches = upsert(current_rows(stored).select(*STORED_COLUMNS), searches)
    write_clustered(searches, f"{attempt}/searches", KEY, [F.col("event_time").desc()])
    replace_table(purchase_counts(events), f"{attempt}/purchase_counts")
    for name in names:
        commit_folder(spark, f"{attempt}/{name}", f"{out}/{name}")
    return {name: f"{out}/{name}" for name in names}


def upsert_archive_targets(spark: SparkSession, archive: str, table: str, out: str, batch_id: int) -> str:
    """Upsert the unconverted searches of a raw archive into the keyed search table at ``table``, and write
    ``rejects`` and ``purchase_counts`` under ``out``; return the location of the table.

    Existing rows of buyers stay.  A stopped run can be repeated with a new ``out`` and the same
    ``batch_id``: the table changes last, in one step."""
    staged = f"{out}/_attempts/{uuid.uuid4().hex[:12]}"
    replace_table(parsed_activity_csv(spark, archive, None), staged)
    parsed = spark.read.parquet(staged)
    events = parsed.where("accepted").select(*LINE_FIELDS)
    parsed.where("not accepted").select("value").write.text(f"{out}/rejects")
    replace_table(purchase_counts(events), f"{out}/purchase_counts")
    upsert_table(archive_targets(events), table, SEARCH_KEY, batch_id, index=("user_id",))
    return table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--activity", required=True)
    parser.add_argument("--format", choices=["parquet", "csv", "archive"], default="parquet")
    parser.add_argument("--stored")
    parser.add_argument("--table", help="keyed search table to upsert an archive into, instead of writing a new one")
    parser.add_argument("--batch-id", type=int, help="id of the upsert, larger than those before")
    parser.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = build_session("retarget-batch")
    size_for_inputs(spark, *[args.activity] + ([args.stored] if args.stored else []))
    stored = spark.read.parquet(args.stored) if args.stored else None
    if args.format == "parquet":
        publish_views(spark.read.parquet(args.activity), stored, args.out)
    elif args.table:
        upsert_archive_targets(spark, args.activity, args.table, args.out, args.batch_id)
    else:
        run_archive_job(spark, args.activity, args.out, stored=stored)

if __name__ == "__main__":
    main()
