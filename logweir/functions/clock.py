"""Timestamp parsing and UTC time bucketing.

Durations are integer microseconds. A *bucket index* numbers fixed-length intervals from the epoch; grouping by it
and formatting afterwards is much cheaper than formatting a date for every row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_8601 = (
    r"\A(?!0000)\d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?+(?:Z|[+-]\d\d:\d\d)?+\z"
)


def parse_timestamp(column: str) -> Column:
    """Parse an ISO 8601 string column as a timestamp, or null if invalid. Values without an offset are read as UTC.

    The regex rejects formats that Spark's cast would accept, such as a bare date or a zone name; the cast
    rejects dates and times that do not exist.
    """
    # In a UTC session the optimizer removes the CASE by constant folding.
    timestamp = F.expr(f"""
        try_cast(
            CASE WHEN current_timezone() IN ('UTC', 'Etc/UTC', 'GMT', 'Z', '+00:00')
                OR endswith({column}, 'Z') OR substring({column}, -6, 1) IN ('+', '-')
            THEN {column} ELSE concat({column}, 'Z') END
        AS TIMESTAMP_LTZ)""")
    return F.when(F.rlike(column, F.lit(_ISO_8601)), timestamp)


def add_duration(timestamp: Column | str, duration: int) -> Column:
    """Add ``duration`` microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration)


def elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket(column: str, interval: int, offset: int = 0) -> Column:
    """Return the index of the ``interval``-sized bucket for the timestamp plus ``offset``; negative before 1970."""
    return F.expr(_time_bucket_sql(column, interval, offset))


def time_bucket_start(column: str, interval: int) -> Column:
    """Convert a bucket index to the bucket's start timestamp."""
    return F.expr(f"timestamp_micros({column} * {interval}L)")


def format_epoch_day(column: str) -> Column:
    """Format days since the epoch as ``yyyy-MM-dd``."""
    return F.expr(f"string(date_from_unix_date(int({column})))")


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return time_bucket_start(_time_bucket_sql(column, HOUR), HOUR)


def utc_date(column: str) -> Column:
    """Return the timestamp's UTC date as ``yyyy-MM-dd``."""
    return format_epoch_day(_time_bucket_sql(column, DAY))


def utc_hour(column: str) -> Column:
    """Return the timestamp's UTC hour, from 0 to 23."""
    return F.expr(f"int(pmod({_time_bucket_sql(column, HOUR)}, 24))")


def date_and_hour(column: str) -> list[Column]:
    """Return the UTC ``date`` and ``hour`` columns used in cleaned records and hourly reports."""
    return [utc_date(column).alias("date"), utc_hour(column).alias("hour")]


def _time_bucket_sql(column: str, interval: int, offset: int = 0) -> str:
    """Build the SQL for a bucket index. ``div`` rounds towards zero, so subtract the remainder first to floor it."""
    micros = f"unix_micros({column}) + {offset}" if offset else f"unix_micros({column})"
    return f"(({micros} - pmod({micros}, {interval})) div {interval})"
