"""UTC time arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
_EPOCH = datetime(1970, 1, 1)

# yyyy-MM-dd HH:mm:ss.SSS, optionally followed by a space and an offset such as +0100.
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}(?: [+-](?:[01]\d|2[0-3])[0-5]\d)?\z"


def parse_utc(col_name: str) -> Column:
    """Parse a string column into a UTC timestamp, or null if it is malformed or not a valid time.

    Values without an offset are treated as UTC.
    """
    local_time = f"try_cast(substr({col_name}, 1, 23) AS TIMESTAMP_NTZ)"
    signed_hours = f"try_cast(substr({col_name}, 25, 3) AS INT)"
    signed_minutes = f"try_cast(substr({col_name}, 25, 5) AS INT) % 100"
    offset_minutes = (
        f"if(octet_length({col_name}) > 23, {signed_hours} * 60 + {signed_minutes}, 0)"
    )
    utc_time = f"{local_time} - {offset_minutes} * INTERVAL 1 MINUTE"
    return F.expr(f"if({col_name} RLIKE r'{_TIMESTAMP_PATTERN}', {utc_time}, NULL)")


def parse_local_date(text: Column) -> Column:
    """Parse the local date from a timestamp string without applying its offset."""
    return F.substring(text, 1, len("yyyy-MM-dd")).try_cast("date")


def utc_literal(value: datetime) -> Column:
    """Create a timestamp literal from a naive `datetime`, interpreted as UTC."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def hours_interval(hours: Column | int) -> Column:
    return F.expr("INTERVAL 1 HOUR") * hours


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from `start` to `end`."""
    return F.call_function("div", end - start, F.expr("INTERVAL 1 MICROSECOND")) / 1e6


def utc_day(col_name: str = "observed_at") -> Column:
    return F.col(col_name).cast("date").alias("utc_day")


def month_start(col_name: str = "observed_at") -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(F.col(col_name).cast("date"), "month").alias("month")


def is_midnight(col_name: str = "observed_at") -> Column:
    return F.col(col_name) == F.col(col_name).cast("date").cast("timestamp_ntz")


def epoch_millis(timestamp: Column) -> Column:
    """Convert `timestamp` to whole milliseconds since the Unix epoch."""
    return F.call_function(
        "div", timestamp - utc_literal(_EPOCH), F.expr("INTERVAL 1 MILLISECOND")
    )


def epoch_hour(timestamp: Column) -> Column:
    """Convert `timestamp` to hours since the Unix epoch, rounded down."""
    return F.unix_date(timestamp.cast("date")) * 24 + F.hour(timestamp)


def from_epoch_hour(hour: Column) -> Column:
    """Convert an `epoch_hour` value to the timestamp at the start of that hour."""
    return utc_literal(_EPOCH) + hours_interval(hour)
