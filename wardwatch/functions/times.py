"""Time arithmetic in microseconds, and UTC conversions independent of the session time zone."""

from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, timestamp_add

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Sentinels for unbounded intervals, with headroom to add or subtract a duration without overflow.
DISTANT_PAST = -(2**62)
DISTANT_FUTURE = 2**62

_WIRE_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"


class Span(NamedTuple):
    """A half-open time interval [`since`, `until`) in epoch microseconds."""

    since: int = DISTANT_PAST
    until: int = DISTANT_FUTURE

    def holds(self, time_col: str) -> Column:
        """Return whether `time_col` is in the interval; supports Parquet predicate pushdown."""
        predicates = ["true"]
        if self.since > DISTANT_PAST:
            predicates.append(f"{time_col} >= timestamp_micros({self.since})")
        if self.until < DISTANT_FUTURE:
            predicates.append(f"{time_col} < timestamp_micros({self.until})")
        return expr(" AND ".join(predicates))

    def overlaps(self, other: "Span") -> bool:
        """Return whether the two intervals overlap."""
        return self.since < other.until and other.since < self.until


ALL_TIME = Span()


def to_epoch_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    since_epoch = dt.replace(tzinfo=dt.tzinfo or UTC) - datetime.fromtimestamp(0, UTC)
    return since_epoch // timedelta(microseconds=1)


def minute_start(epoch_micros: int) -> int:
    """Round epoch microseconds down to the start of the minute."""
    return epoch_micros - epoch_micros % MINUTE


def block_start(time_col: str, width_micros: int) -> Column:
    """Return the start of the fixed-width bucket containing `time_col`, in epoch microseconds."""
    return expr(
        f"unix_micros({time_col}) - pmod(unix_micros({time_col}), {width_micros})"
    )


def utc_date(time_col: str) -> Column:
    """Return the UTC date of `time_col`."""
    return date_from_unix_date((block_start(time_col, DAY) / DAY).cast("int"))


def format_utc(time_col: str) -> Column:
    """Format `time_col` in UTC, e.g. '2025-12-31 23:59:59', truncating fractional seconds."""
    seconds = (block_start(time_col, SECOND) / SECOND).cast("bigint")
    return timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "string"
    )


def parse_wire_time(text: str) -> Column:
    """Parse a timestamp in the exact format 2026-01-31T23:59:59.000Z; return null otherwise."""
    return expr(
        f"IF({text} RLIKE r'{_WIRE_TIME}', try_cast({text} AS TIMESTAMP), NULL)"
    )
