"""Maintenance jobs on the stored search table.

* ``retract_job``: remove every key whose shopper has now bought in the category,
  writing the rest to a second table.
* ``deletion_job``: remove the keys listed in a deletions table, writing a new
  table version.
* ``cluster_job``: lay the table out for lookups.
* ``compact_job``: resolve a table written batch by batch (one ``batch_id``
  partition per write) into one snapshot, so readers stop resolving every batch.

Every job writes a new directory and leaves its inputs untouched.

Usage::

    spark-submit --py-files retarget.zip retarget/plans/maintenance.py retract --stored PATH --activity PATH --out PATH
    spark-submit --py-files retarget.zip retarget/plans/maintenance.py delete --stored PATH --deletions PATH --out PATH
    spark-submit --py-files retarget.zip retarget/plans/maintenance.py cluster --stored PATH --out PATH
    spark-submit --py-files retarget.zip retarget/plans/maintenance.py compact --stored PATH --out PATH
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retarget.config import build_session, size_for_inputs
from retarget.operators.stored import apply_deletions, current_rows, retract_purchased
from retarget.schema import KEY
from retarget.sources.tables import replace_table, write_clustered


def retract_job(stored: DataFrame, activity: DataFrame, out: str) -> str:
    return replace_table(retract_purchased(stored, activity), out)


def deletion_job(stored: DataFrame, deletions: DataFrame, out: str) -> str:
    return replace_table(apply_deletions(stored, deletions), out)


def cluster_job(stored: DataFrame, out: str) -> str:
    """Write the current stored rows with each key's rows together, newest first."""
    return write_clustered(current_rows(stored), out, KEY, [F.col("event_time").desc()])


def compact_job(stored: DataFrame, out: str) -> str:
    """Write the current rows of a table written batch by batch (newest write of
    each key wins) as one snapshot, laid out for lookups."""
    return cluster_job(stored, out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("mode", choices=["retract", "delete", "cluster", "compact"])
    parser.add_argument("--stored", required=True)
    parser.add_argument("--activity")
    parser.add_argument("--deletions")
    parser.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = build_session("retarget-maintenance")
    size_for_inputs(spark, *[args.stored] + [x for x in (args.activity, args.deletions) if x])
    stored = spark.read.parquet(args.stored)
    if args.mode == "retract":
        retract_job(stored, spark.read.parquet(args.activity), args.out)
    elif args.mode == "delete":
        deletion_job(stored, spark.read.parquet(args.deletions), args.out)
    elif args.mode == "compact":
        compact_job(stored, args.out)
    else:
        cluster_job(stored, args.out)


if __name__ == "__main__":
    main()
