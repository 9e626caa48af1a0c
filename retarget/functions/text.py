"""Text formats of the log: CSV lines and JSON records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A field needs quotes when it holds the separator, a quote, a line break, or
# white space at either end.
_NEEDS_QUOTES = r'[,"\r\n]|^[ \t\n\x0B\f\r]|[ \t\n\x0B\f\r]$'


def csv_field(value: Column) -> Column:
    """One CSV field: null becomes empty; a field that needs it is enclosed in
    double quotes with inner quotes doubled; any other field is written plain."""
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text)


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def format_time(ts: Column) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` UTC, whatever the session time zone.

    Built from the epoch seconds (UTC day and time of day), so no time-zone rule
    is involved."""
    seconds = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
    of_day = F.pmod(seconds, F.lit(86400))
    return F.concat(
        day.cast("string"), F.lit(" "),
        _two_digits(F.floor(of_day / 3600)), F.lit(":"),
        _two_digits(F.floor(F.pmod(of_day, F.lit(3600)) / 60)), F.lit(":"),
        _two_digits(F.pmod(of_day, F.lit(60))),
    )


def activity_line() -> Column:
    """The six-field activity line of an event: time, user name, user id, product
    id, category id and action.  Every line has six fields, nulls included."""
    fields = [
        format_time(F.col("event_time")),
        F.col("username"),
        F.col("user_id"),
        F.col("product_id"),
        F.col("category_id"),
        F.col("action"),
    ]
    return F.concat_ws(",", *[csv_field(f) for f in fields])


def json_record(fields: dict[str, Column]) -> Column:
    """A JSON object with the given keys; null values are written as JSON null."""
    return F.to_json(
        F.struct(*[c.alias(k) for k, c in fields.items()]), {"ignoreNullFields": "false"}
    )


def to_json_records(df: DataFrame, names: dict[str, str] | None = None) -> DataFrame:
    """Each row as one JSON object (column ``record``); ``names`` renames columns to
    the record's keys, timestamps are written as ``yyyy-MM-dd HH:mm:ss`` UTC and
    nulls as JSON null."""
    names = names or {c: c for c in df.columns}
    fields = {}
    for col, key in names.items():
        is_time = dict(df.dtypes)[col] == "timestamp"
        fields[key] = format_time(F.col(col)) if is_time else F.col(col)
    return df.select(json_record(fields).alias("record"))
