"""Parsing of order times that land in several text shapes.

The replication service lands ``order_datetime`` as ISO text (with or without a
``T``, optionally with a UTC offset), as epoch seconds, and sometimes as junk.
:func:`normalize_timestamp` turns all of them into one ``timestamp``; it is a
pure Column expression, so it runs vectorised inside the scan's codegen stage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ISO-8601 text accepted as an instant: a date, optionally followed by a space or
# "T", a time, an optional fraction and an optional +HH:MM / -HH:MM offset.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?)?$"
# Text made of digits only is read as seconds since 1970-01-01 00:00 UTC.
EPOCH_DIGITS_PATTERN = r"^\d+$"

# Shapes of raw time text, tested in this order (see classify_time_text).
TIME_FORMS = ("null", "digits_10", "digits_long", "iso_offset", "iso_t", "iso_space", "other")


def normalize_timestamp(col: Column | str, epoch_unit: str = "s") -> Column:
    """Parse text, epoch numbers or timestamps into a ``timestamp`` (NULL if unparseable).

    * Timestamps pass through; dates become midnight.
    * ISO text (see :data:`ISO_TIME_PATTERN`) is that instant, offsets converted to UTC.
    * Digits-only text is an epoch count in ``epoch_unit`` (``"s"`` or ``"ms"``).
      With the default seconds, a 13-digit millisecond value lands far in the
      future, exactly as the upstream models read it.
    * Anything else is NULL. Nothing here raises, even under ANSI mode.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = {"s": 1, "ms": 1000}[epoch_unit]
    text = c.cast("string")
    epoch = text.try_cast("bigint")
    if scale != 1:
        epoch_ts = F.timestamp_millis(epoch)
    else:
        epoch_ts = epoch.cast("timestamp")
    return (
        F.when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp"))
        .when(text.rlike(EPOCH_DIGITS_PATTERN), epoch_ts)
    )


def normalize_timestamp_of(df_type: T.DataType, col: Column | str) -> Column:
    """Type-aware form: timestamps and dates are cast directly, numbers are epochs,
    text goes through :func:`normalize_timestamp`."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(df_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return c.cast("timestamp")
    if isinstance(df_type, (T.LongType, T.IntegerType, T.ShortType)):
        return c.cast("timestamp")
    return normalize_timestamp(c)


def classify_time_text(col: Column | str) -> Column:
    """Name the shape of a raw time text, one of :data:`TIME_FORMS`."""
    c = F.col(col) if isinstance(col, str) else col
    clock = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?"
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(c.rlike(r"^\d{1,10}$"), F.lit("digits_10"))
        .when(c.rlike(r"^\d{11,}$"), F.lit("digits_long"))
        .when(c.rlike("^" + clock + r"[+-]\d{2}:\d{2}$"), F.lit("iso_offset"))
        .when(c.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$"), F.lit("iso_t"))
        .when(c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$"), F.lit("iso_space"))
        .otherwise(F.lit("other"))
    )


def utc_instant(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal that doesn't depend on the time zone of the Python process:
    a value without a zone is UTC. Text is cast as it is."""
    if isinstance(value, dt.datetime):
        value = (value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)).isoformat(" ")
    elif isinstance(value, dt.date):
        value = f"{value.isoformat()} 00:00:00+00:00"
    return F.lit(value).cast("timestamp")
