"""UTC date and timestamp expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_EPOCH_SECONDS = r"\A[0-9]{1,10}\z"
_DATE_AND_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def period_start(timestamp: Column | str, interval: str) -> Column:
    """Truncate a timestamp to the first UTC date of its ``day``, ``week``, ``month``, ``quarter`` or ``year``."""
    if interval not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"Unknown interval {interval!r}.")
    return (
        utc_date(timestamp)
        if interval == "day"
        else F.trunc(utc_date(timestamp), interval)
    )


def parse_instant(text: Column) -> Column:
    """Parse epoch seconds (up to ten digits) or ``yyyy-MM-dd HH:mm:ss`` in UTC; return null otherwise."""
    from_epoch = F.timestamp_seconds(text.try_cast("bigint"))
    from_datetime = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(_EPOCH_SECONDS), from_epoch).when(
        text.rlike(_DATE_AND_TIME), from_datetime
    )
