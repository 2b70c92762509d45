"""Time expressions: ISO text to instants, whole seconds, and fixed windows."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Full-precision ISO-8601 UTC text, six fractional digits and a 'Z' suffix.
ISO_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Date and time with optional seconds, fraction and zone.
ISO_TIME = r"^\s*\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d*)?)?\s*(Z|[+-]\d{2}:?\d{2})?\s*$"
# Timestamp text at nine fractional digits, used inside prediction keys.
NANOS_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_bucket(ts: Column | str, seconds: int) -> Column:
    """Number of the ``seconds``-wide interval since the epoch; earlier instants have negative ones."""
    micros, width = F.unix_micros(_col(ts)), F.lit(seconds * 1_000_000).cast("long")
    return F.call_function("div", micros - F.pmod(micros, width), width)


def iso_to_ts(c: Column | str) -> Column:
    """Parse ISO-8601 text into an instant, null when it cannot be read.

    A date and a time are required: a number, a bare date or a bare time of
    day is not an instant.
    Digits beyond the sixth fractional digit are cut, not rounded, which is
    how Spark's timestamp cast treats the source's seven-digit fractions.
    """
    return F.when(_col(c).rlike(ISO_TIME), F.try_to_timestamp(_col(c)))


def whole_seconds(c: Column | str) -> Column:
    """Seconds since the epoch, each instant cut down to its second."""
    return F.unix_seconds(_col(c))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Fractional seconds from ``start`` to ``end`` at microsecond precision."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def floor_to(c: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-wide epoch-aligned interval holding an instant."""
    micros = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(_col(c)) / micros) * micros)


def to_iso_micros(c: Column | str) -> Column:
    return F.date_format(_col(c), ISO_MICROS_FORMAT)
