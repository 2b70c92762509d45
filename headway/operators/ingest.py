"""Message parsing, the quarantine split and ingest-time partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from headway.functions.times import iso_to_ts


def parse_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Decode each message value as UTF-8 JSON with a declared schema.

    Keeps the text as ``value_str`` and the parsed struct as ``msg``. Unknown
    keys are ignored, a field of the wrong type becomes null while its
    siblings survive, and unreadable or empty text gives null fields. Times
    are ISO-8601 with a date and a time; digits past the sixth fractional
    digit are cut.
    """
    text = F.col("value").cast("string")
    # Times are read as text first, since a typed parse would also take numbers and bare times of day.
    times = {f.name for f in schema.fields if isinstance(f.dataType, TimestampType)}
    as_text = StructType([StructField(f.name, StringType()) if f.name in times else f for f in schema.fields])
    parsed = messages.select(text.alias("value_str"), F.from_json(text, as_text).alias("raw"))
    fields = [(iso_to_ts(F.col(f"raw.{f.name}")) if f.name in times else F.col(f"raw.{f.name}")).alias(f.name)
              for f in schema.fields]
    return parsed.select("value_str", F.struct(*fields).alias("msg"))


def _accepted(msg: str = "msg"):
    return F.col(f"{msg}.event_type").isNotNull() & F.col(f"{msg}.event_ts").isNotNull()


def split_quarantine(parsed: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """(good, bad): a message is good when its event type and event time parsed.

    Good rows are flattened to the schema's fields; bad rows keep only the
    original text, which is what one debugs from.
    """
    good = parsed.filter(_accepted()).select(*[F.col(f"msg.{f.name}").alias(f.name) for f in schema.fields])
    bad = parsed.filter(~_accepted()).select("value_str")
    return good, bad


def add_ingest_partitions(df: DataFrame) -> DataFrame:
    """``date`` and ``hour`` (0-23) of ``ingested_at`` in UTC, null when it is null."""
    return df.withColumn("date", F.to_date("ingested_at")).withColumn("hour", F.hour("ingested_at"))


def to_bronze(messages: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Messages to (bronze rows with ingest partitions, quarantined text)."""
    good, bad = split_quarantine(parse_messages(messages, schema), schema)
    return add_ingest_partitions(good), bad


def quarantine_text(bad: DataFrame) -> DataFrame:
    """Rejected text ready for a line-oriented text sink.

    Backslashes and line breaks are escaped, so that every message is one
    line, and a message without a value (a tombstone) is written as ``\\N``.
    """
    text = F.col("value_str")
    for plain, escaped in (("\\", "\\\\"), ("\r", "\\r"), ("\n", "\\n")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return bad.select(F.coalesce(text, F.lit("\\N")).alias("value"))


def original_text(line: str = "value"):
    """The message text that ``quarantine_text`` wrote as one line."""
    def part(text):
        return F.replace(F.replace(text, F.lit("\\r"), F.lit("\r")), F.lit("\\n"), F.lit("\n"))

    # A pair of backslashes is one that was in the message; the text between pairs holds the other escapes.
    parts = F.transform(F.split(F.col(line), r"\\\\"), part)
    return F.when(F.col(line) != "\\N", F.array_join(parts, "\\"))
