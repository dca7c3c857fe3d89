"""Timestamp helpers: day-first formats, tumbling windows and inclusive time ranges."""

import re
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_format,
    lit,
    pmod,
    rlike,
    timestamp_micros,
    timestamp_seconds,
    try_to_timestamp,
    unix_micros,
    when,
)

MINUTE = 60
FIVE_MINUTES = 300
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000

# Timestamp format used in messages, and the regex that validates it.
WIRE_TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"
_WIRE_TIME_PATTERN = r"\d\d/\d\d/(?!0000)\d{4} \d\d:\d\d:\d\d"

# User-supplied period bounds have the same format, with optional zero padding.
_BOUND_FORMAT = "d/M/yyyy H:m:s"
_BOUND_PATTERN = r"(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?):(\d\d?):(\d\d?)"


def format_time(timestamp: Column | str) -> Column:
    """Format a timestamp in the wire format, dropping fractional seconds."""
    return date_format(timestamp, WIRE_TIME_FORMAT)


def parse_time(text: Column | str) -> Column:
    """Parse a wire-format timestamp, returning null if it is invalid."""
    return _parse_timestamp_strict(text, _WIRE_TIME_PATTERN, WIRE_TIME_FORMAT)


def parse_bound(text: Column | str) -> Column:
    """Parse a user-supplied period bound as a timestamp, returning null if it is invalid."""
    return _parse_timestamp_strict(text, _BOUND_PATTERN, _BOUND_FORMAT)


def _parse_timestamp_strict(text: Column | str, shape: str, time_format: str) -> Column:
    well_formed = rlike(text, lit(rf"\A{shape}\z"))
    return when(well_formed, try_to_timestamp(text, lit(time_format)))


def window_index(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the tumbling window containing ``timestamp``, from the Unix epoch."""
    micros = unix_micros(timestamp)
    window_micros = lit(seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, window_micros), window_micros)


def window_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the tumbling window of the given length containing ``timestamp``."""
    return timestamp_seconds(window_index(timestamp, seconds) * seconds)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def event_time(started_at: Column | str, tick: Column) -> Column:
    """Return the event time of a run's tick, truncated to whole seconds."""
    return add_seconds(window_start(started_at, 1), tick)


def time_span(start_col: str, end_col: str) -> list[Column]:
    """Return min-start and max-end aggregates, in epoch microseconds for use with ``in_span``."""
    return [F.min(unix_micros(start_col)), F.max(unix_micros(end_col))]


def in_span(time_col: str, start_micros: int | None, end_micros: int | None) -> Column:
    """Check whether ``time_col`` is in a collected ``time_span``. Supports predicate pushdown."""
    return col(time_col).between(
        *(timestamp_micros(lit(bound)) for bound in (start_micros, end_micros))
    )


def as_utc(dt: datetime) -> datetime:
    """Return ``dt`` as an aware UTC datetime; Spark would read a naive one as system local time."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal, treating a naive ``dt`` as UTC."""
    return lit(as_utc(dt).isoformat()).cast("timestamp")


def parse_bound_datetime(text: str) -> datetime:
    """Parse ``day/month/year hour:minute:second`` as UTC, or raise ``ValueError``."""
    match = re.fullmatch(_BOUND_PATTERN, text or "", re.ASCII)
    if not match:
        raise ValueError(
            f"{text!r} is not written as day/month/year hour:minute:second"
        )
    day, month, year, hour, minute, second = map(int, match.groups())
    try:
        return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)
    except ValueError as error:
        raise ValueError(f"{text!r} is no real date and time: {error}") from None


@dataclass(frozen=True)
class Period:
    """A time range with inclusive bounds. It is empty if ``end`` is before ``start``."""

    start: datetime
    end: datetime

    @classmethod
    def parse(cls, start: str, end: str) -> "Period":
        """Parse two day-first bounds (zero padding optional); raise ``ValueError`` if malformed."""
        return cls(parse_bound_datetime(start), parse_bound_datetime(end))

    def contains(self, time_col: str = "time") -> Column:
        """Check whether ``time_col`` is in the period. Supports predicate pushdown."""
        return col(time_col).between(
            timestamp_literal(self.start), timestamp_literal(self.end)
        )
