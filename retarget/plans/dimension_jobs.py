"""Dimension jobs: the user dictionary and the typed legacy log.

Usage::

    spark-submit --py-files retarget.zip retarget/plans/dimension_jobs.py users --lines PATH --blocklist PATH --out PATH
    spark-submit --py-files retarget.zip retarget/plans/dimension_jobs.py legacy --lines PATH --out PATH
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from retarget.config import build_session, size_for_inputs
from retarget.operators.dimensions import prepare_user_dictionary
from retarget.sources.legacy import parse_legacy_lines, read_legacy_files
from retarget.sources.tables import replace_table


def user_dictionary_job(lines: DataFrame, blocklist: DataFrame, out: str, limit: int | None = 50_000) -> str:
    """Write the user dictionary built from raw name lines."""
    return replace_table(prepare_user_dictionary(lines, blocklist, limit), out)


def legacy_log_job(lines: DataFrame, out: str) -> str:
    """Write the typed rows of legacy log lines as a log table."""
    return replace_table(parse_legacy_lines(lines), out)


def _lines(spark: SparkSession, path: str, form: str) -> DataFrame:
    """Name or log lines from a table of lines, or raw text files."""
    return spark.read.parquet(path) if form == "parquet" else read_legacy_files(spark, path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("mode", choices=["users", "legacy"])
    parser.add_argument("--lines", required=True)
    parser.add_argument("--lines-format", choices=["parquet", "text"], default="parquet")
    parser.add_argument("--blocklist")
    parser.add_argument("--out", required=True)
    parser.add_argument("--limit", type=int, default=50_000)
    args = parser.parse_args(argv)
    spark = build_session("retarget-dimensions")
    size_for_inputs(spark, *[args.lines] + ([args.blocklist] if args.blocklist else []))
    if args.mode == "users":
        user_dictionary_job(spark.read.parquet(args.lines), spark.read.parquet(args.blocklist),
                            args.out, args.limit or None)
    else:
        legacy_log_job(_lines(spark, args.lines, args.lines_format), args.out)


if __name__ == "__main__":
    main()
