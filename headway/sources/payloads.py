"""Saved API responses, one row per element of each response's JSON array."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def read_payloads(responses: DataFrame, feed: str | None = None) -> DataFrame:
    """One row per array element of each saved response body.

    Columns: ``response_id``, ``feed``, ``request_line_id`` (the polled line
    of the request), ``fetched_at``, ``text``, the element as it was sent, and
    ``record``, the same as a VARIANT. A VARIANT keeps every key, so later steps
    can tell an absent key from an explicit null. The body is split before its
    elements are read: one that can't be, because it has a key twice, has a null
    ``record`` and leaves the others alone. An empty or unreadable body gives no
    rows.
    """
    if feed is not None:
        responses = responses.filter(F.col("feed") == feed)
    elements = responses.select(
        "response_id", "feed", F.col("line_id").alias("request_line_id"), "fetched_at",
        F.posexplode(F.from_json(F.col("body"), "array<string>")).alias("position", "text"))
    return elements.withColumn("text", F.coalesce("text", F.lit("null"))).withColumn("record", F.try_parse_json("text"))


def has_key(record: Column | str, key: str) -> Column:
    """True when ``key`` is present in the object, even with a null value."""
    rec = F.col(record) if isinstance(record, str) else record
    return F.try_variant_get(rec, f"$.{key}", "variant").isNotNull()


def has_all_keys(record: Column | str, keys) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & has_key(record, k)
    return cond


def text_field(record: Column | str, key: str) -> Column:
    rec = F.col(record) if isinstance(record, str) else record
    return F.try_variant_get(rec, f"$.{key}", "string")


def json_text(record: Column | str, key: str) -> Column:
    """The JSON text of a nested value (for example ``'[]'``); null when absent or null."""
    rec = F.col(record) if isinstance(record, str) else record
    value = F.try_variant_get(rec, f"$.{key}", "variant")
    return F.when(~F.is_variant_null(value), F.to_json(value))


def read_saved_responses(spark: SparkSession, path: str) -> DataFrame:
    """Saved response files (one JSON array per file) in the stored responses' shape.

    Files are laid out as ``<path>/feed=<feed>/line_id=<line>/<any name>.json``
    (``line_id`` may be absent for mode-wide requests). Each file is read whole
    as one row: ``body`` is its text, ``feed`` and ``line_id`` come from the
    folders, ``fetched_at`` is the file's modification time, ``request_path``
    its path and ``response_id`` a stable 64-bit hash of that path.
    """
    files = (spark.read.text(path, wholetext=True)
             .select(F.col("value").alias("body"),
                     F.col("_metadata.file_path").alias("request_path"),
                     F.col("_metadata.file_modification_time").alias("fetched_at"),
                     *[c for c in ("feed", "line_id")]))
    return files.select(F.xxhash64("request_path").alias("response_id"), "feed", "request_path",
                        F.col("line_id").cast("string").alias("line_id"), "fetched_at", "body")
