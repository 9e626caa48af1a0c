"""Activity log lines: ``time,user,userid,productid,categoryid,action``.

Lines are read with a declared schema, never inferred, and converted at ingest.
Quoting is double quotes with doubled inner quotes.  Nothing is trimmed, so a
padded number does not convert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retarget.functions.events import normalize_event_time
from retarget.functions.text import activity_line
from retarget.schema import ACTIVITY_LINE_SCHEMA, LINE_FIELDS, LINE_TIME_FORMAT

CORRUPT = "_corrupt_line"

# Reader options of the activity CSV format.
CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "timestampFormat": LINE_TIME_FORMAT,
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "mode": "PERMISSIVE",
}

CHECKED_SCHEMA = T.StructType(ACTIVITY_LINE_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])


def _empty_to_null(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) if c in ("username", "action") else F.col(c)
          for c in df.columns]
    )


def conform_activity(raw: DataFrame) -> DataFrame:
    """Name the six positional columns of an untyped log (such as a CSV read without
    a schema) and convert them to the stored types; a value that does not convert
    becomes null instead of failing the job.  Times may be in either log format."""
    named = raw.toDF(*LINE_FIELDS, *[f"_extra{i}" for i in range(len(raw.columns) - len(LINE_FIELDS))])
    return named.select(
        normalize_event_time(F.col("event_time").cast("string")).alias("event_time"),
        F.col("username").cast("string").alias("username"),
        *[F.col(c).cast("string").try_cast("bigint").alias(c) for c in ("user_id", "product_id", "category_id")],
        F.col("action").cast("string").alias("action"),
    )


def read_activity_csv(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Scan headerless activity CSV files into typed rows, one per non-empty line.

    A field that is missing, empty or does not convert is null; fields past the
    sixth are ignored.  ``glob`` restricts the files read, such as ``*.csv``.
    """
    lines = _read_lines(spark, path, glob).where("value <> ''")  # the CSV scan would skip blanks too
    fields = lines.select(F.from_csv("value", ACTIVITY_LINE_SCHEMA.simpleString(), CSV_OPTIONS).alias("_line"))
    return _empty_to_null(fields.select(*[F.col(f"_line.{c}").alias(c) for c in LINE_FIELDS]))


def _read_lines(spark: SparkSession, path: str, glob: str | None) -> DataFrame:
    return (spark.read.option("pathGlobFilter", glob) if glob else spark.read).text(path)


def accepted(parsed: DataFrame) -> Column:
    """A line is accepted when it has exactly six fields, every value converts, and
    only the user name may be empty."""
    return (
        F.col(CORRUPT).isNull()
        & F.col("event_time").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("category_id").isNotNull()
        & F.col("action").isNotNull()
    )


def parsed_activity_csv(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every line of archive files as ``value``, with its typed fields and whether it is
    ``accepted``.

    Lines are read as text and parsed with ``from_csv`` against the declared schema: unlike
    the CSV scan, whose column pruning skips the field-count check when only some
    columns are needed, the expression always checks the whole line.
    """
    from retarget.sources.messages import parsed_messages

    return parsed_messages(_read_lines(spark, path, glob))


def export_lines(activity: DataFrame) -> DataFrame:
    """Each event as its headerless CSV line (column ``line``), nulls as empty
    fields, quoting only where a field needs it."""
    return activity.select(activity_line().alias("line"))


def write_activity_csv(activity: DataFrame, path: str) -> str:
    """Write events as headerless six-field CSV files, the archive and producer
    format, and return the folder written."""
    export_lines(activity).write.mode("errorifexists").text(path)
    return path
