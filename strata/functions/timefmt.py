"""Parsing instants and days from text and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant with a 'Z' or a numeric +hh:mm offset, optional fraction.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
# Start of the year 1 and end of the year 9999, in milliseconds since 1970.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999
# Calendar date written as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def iso_instant(text: Column) -> Column:
    """Timestamp of an ISO-8601 instant with zone; null for anything else."""
    return F.when(text.rlike(ISO_INSTANT_PATTERN), text.try_cast("timestamp"))


def iso_date(text: Column) -> Column:
    """Date of a YYYY-MM-DD text that names a real calendar day; null otherwise."""
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, F.lit("yyyy-MM-dd")))


def instant_or_epoch_millis(value: Column) -> Column:
    """Timestamp of a JSON value: ISO-8601 text, or a number of milliseconds since 1970-01-01 UTC.

    ``value`` is a variant.  Digits in quotes are no number, and a number outside the years 1 to 9999 gives null.
    """
    text = F.try_variant_get(value, "$", "string")
    millis = text.try_cast("decimal(38,6)").try_cast("bigint")
    in_range = millis.between(FIRST_MILLIS, LAST_MILLIS)
    return F.when(F.schema_of_variant(value) == "STRING", iso_instant(text)).otherwise(F.timestamp_millis(F.when(in_range, millis)))


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant; jobs run with the session time zone set to UTC."""
    return F.to_date(ts)


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def week_start(day: Column) -> Column:
    """Monday on or before the day (ISO week start)."""
    return F.date_trunc("week", day).cast("date")
