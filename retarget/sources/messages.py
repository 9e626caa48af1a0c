"""Activity topic messages: one CSV line per message value.

``parse_messages`` works on batch and streaming DataFrames alike, so the stream
jobs and the archive jobs share one definition of an accepted message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retarget.functions.events import one_per_event
from retarget.functions.text import activity_line
from retarget.sources.activity import CHECKED_SCHEMA, CORRUPT, CSV_OPTIONS, accepted
from retarget.schema import LINE_FIELDS

_FROM_CSV_OPTIONS = {k: v for k, v in CSV_OPTIONS.items() if k != "header"}
_FROM_CSV_OPTIONS["columnNameOfCorruptRecord"] = CORRUPT


def parsed_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Every message with its six parsed fields and an ``accepted`` flag.

    A message is accepted when its value is exactly six CSV fields: a
    ``yyyy-MM-dd HH:mm:ss`` time, a user name (empty means null), three 64-bit
    integer ids and a non-empty action.  Nothing is trimmed; unknown actions are
    accepted as written.
    """
    line = F.from_csv(F.col(value_col), CHECKED_SCHEMA.simpleString(), _FROM_CSV_OPTIONS)
    # Filters on plain fields would move below the parsing and repeat it for each field they name.
    out = messages.select("*", F.inline(F.array(line)))
    out = out.withColumn("username", F.when(F.col("username") != "", F.col("username")))
    out = out.withColumn("action", F.when(F.col("action") != "", F.col("action")))
    return out.withColumn("accepted", F.coalesce(accepted(out), F.lit(False))).drop(CORRUPT)


def parse_messages(messages: DataFrame, value_col: str = "value"):
    """Split messages into ``(events, rejects)``.

    Events keep the message's own columns (such as ``msg_offset``) and the six
    typed fields; rejects keep the message's columns unchanged.  Each message
    lands in exactly one of the two.
    """
    parsed = parsed_messages(messages, value_col)
    events = parsed.where("accepted").drop("accepted")
    events = events.select(*[c for c in events.columns if c != value_col])
    rejects = parsed.where(~F.col("accepted")).select(*messages.columns)
    return events, rejects


def encode_messages(activity: DataFrame, key_col: str | None = None) -> DataFrame:
    """Events as topic messages (one per distinct ``seq``): ``value`` is the
    six-field CSV line, ``msg_key`` the optional key as text.  Written with
    ``write.format("kafka")`` after renaming to ``key`` and ``value``."""
    events = one_per_event(activity)
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    cols = ["seq"] if "seq" in events.columns else []
    return events.select(*cols, key.alias("msg_key"), activity_line().alias("value"))


def write_messages(messages: DataFrame, path: str) -> str:
    """Write messages in the topic's key and value form to a new Parquet folder,
    the file stand-in for a topic that stream jobs can read back."""
    messages.write.mode("errorifexists").parquet(path)
    return path


def publish_messages(messages: DataFrame, topic: str, servers: str) -> None:
    """Send messages to a Kafka topic (needs the Kafka connector on the classpath)."""
    (messages.select(F.col("msg_key").alias("key"), "value")
     .write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("topic", topic)
     .save())
