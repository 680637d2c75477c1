"""Timestamps: the API's local period-end text and daily period ends."""

from pyspark.sql import Column, functions as F

# Date, a 'T' or a space, hours and minutes, optional seconds; anything after
# (fractions, an offset or 'Z') is ignored, never converted.
_LOCAL_DATETIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(:(\d{2}))?"
_LOCAL_DATE = r"^\d{4}-\d{2}-\d{2}"


def parse_local_timestamp(text: Column) -> Column:
    """ISO-8601 local text to a wall-clock ``TIMESTAMP_NTZ`` to the second.

    The offset is dropped, not applied.  A string whose time part is missing
    or invalid (hour 25, say) falls back to its date's midnight when the first
    ten characters are a valid date; anything else gives NULL.  Each row is
    judged on its own, so the result never depends on the other rows.
    """
    date_part = F.regexp_extract(text, _LOCAL_DATETIME, 1)
    hours = F.regexp_extract(text, _LOCAL_DATETIME, 2)
    minutes = F.regexp_extract(text, _LOCAL_DATETIME, 3)
    seconds = F.regexp_extract(text, _LOCAL_DATETIME, 5)
    full = F.when(
        date_part != "",
        F.concat_ws(" ", date_part,
                    F.concat_ws(":", hours, minutes,
                                F.when(seconds == "", F.lit("00")).otherwise(seconds))),
    ).try_cast("timestamp_ntz")
    day_only = F.when(
        text.rlike(_LOCAL_DATE),
        F.concat(F.substring(text, 1, 10), F.lit(" 00:00:00")),
    ).try_cast("timestamp_ntz")
    return F.coalesce(full, day_only)


def period_end_of_day(ts: Column) -> Column:
    """Midnight after the wall-clock date of ``ts``: a daily period's end."""
    return F.date_add(F.to_date(ts), 1).cast("timestamp_ntz")


def reading_date(ts: Column) -> Column:
    """The calendar date of a stored reading's timestamp (partition column)."""
    return F.to_date(ts)


def measured_day(period_end: Column) -> Column:
    """The day a reading was measured: a stamp at midnight ends the day before."""
    return F.to_date(period_end - F.expr("INTERVAL 1 MICROSECOND"))
