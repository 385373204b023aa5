"""Event-time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of a Spark timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_LOCAL_TIME_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss[.ffffff][Z|+hh:mm|-hh:mm]`` as a timestamp, defaulting to UTC.

    Return null for other formats and for invalid dates, times or offsets. The regex is needed
    because a plain cast also accepts date-only strings, padding and time zone names.
    """
    offset_timestamp = text.try_cast("timestamp")
    utc_timestamp = F.concat(text, F.lit("Z")).try_cast("timestamp")
    return F.when(
        text.rlike(rf"^{_LOCAL_TIME_PATTERN}{_OFFSET_PATTERN}\z"), offset_timestamp
    ).when(text.rlike(rf"^{_LOCAL_TIME_PATTERN}\z"), utc_timestamp)


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the epoch-aligned, fixed-length period containing ``timestamp``."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def truncate_to_hour(local_time: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour; ``date_trunc`` would use the session time zone."""
    midnight = local_time.cast("date").cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.hour(local_time), midnight)
