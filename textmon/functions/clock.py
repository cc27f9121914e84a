"""UTC time arithmetic that is independent of the session time zone."""

from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MINUTES_PER_DAY = 1440

# A datetime, an ISO 8601 string, or microseconds since the epoch.
Instant = datetime | str | int

_EPOCH = datetime.fromtimestamp(0, UTC)
_NAIVE_TIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"
# ISO 8601, extended or basic format: date, hours and minutes, optional seconds, offset.
_OFFSET_TIME_PATTERN = r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,]\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)\z"


def epoch_micros(time: Instant) -> int:
    """Convert to microseconds since the epoch. Times without an offset are treated as UTC."""
    if isinstance(time, str):
        time = datetime.fromisoformat(time)
    if isinstance(time, datetime):
        return (time.replace(tzinfo=time.tzinfo or UTC) - _EPOCH) // timedelta(
            microseconds=1
        )
    return time


def time_literal(time: Instant) -> Column:
    return F.timestamp_micros(F.lit(epoch_micros(time)))


@dataclass(frozen=True)
class TimeRange:
    """A half-open time interval ``(start, end]``. A bound of None leaves that side unbounded.

    Both bounds are normalized to microseconds since the epoch.
    """

    start: Instant | None = None
    end: Instant | None = None

    def __post_init__(self) -> None:
        for name in ("start", "end"):
            if (time := getattr(self, name)) is not None:
                object.__setattr__(self, name, epoch_micros(time))

    def holds(self, ts: str) -> Column:
        after_start = F.lit(self.start is None or F.col(ts) > time_literal(self.start))
        return after_start & F.lit(
            self.end is None or F.col(ts) <= time_literal(self.end)
        )

    def overlaps(self, start: int, end: int) -> bool:
        return (self.start is None or self.start < end) and (
            self.end is None or start < self.end
        )

    def for_windows(self, minutes: int, step: int = 1) -> Self:
        """Return the range covered by the sliding windows that end within this range.

        Each window is ``minutes`` long and ends on a multiple of ``step`` minutes.
        """
        window_micros = minutes * MICROS_PER_MINUTE
        step_micros = step * MICROS_PER_MINUTE
        start = (
            None
            if self.start is None
            else (self.start // step_micros + 1) * step_micros - window_micros
        )
        return replace(
            self, start=start, end=self.end and self.end // step_micros * step_micros
        )


def ceil_time(ts: Column | str, minutes: int = 1) -> Column:
    """Round ``ts`` up to a multiple of ``minutes``, the end of its ``(start, end]`` window."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(
        micros + F.pmod(-micros, F.lit(minutes * MICROS_PER_MINUTE))
    )


def add_minutes(ts: Column | str, minutes: Column | int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(minutes).cast("long") * MICROS_PER_MINUTE
    )


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, returning null on overflow."""
    return F.timestamp_micros(F.try_multiply(millis, F.lit(1000)))


def epoch_minute(ts: Column | str) -> Column:
    """Return the number of whole minutes since the epoch."""
    return F.floor(F.unix_seconds(ts) / 60)


def ceil_epoch_hour(ts: Column | str) -> Column:
    """Return the hours from the epoch to the end of the hourly ``(start, end]`` window of ``ts``."""
    return (F.unix_seconds(ceil_time(ts, 60)) / 3600).cast("long")


def epoch_day(ts: Column | str) -> Column:
    """Return the number of whole days since the epoch."""
    return F.floor(epoch_minute(ts) / MINUTES_PER_DAY).cast("int")


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(epoch_day(ts))


def format_utc_time(ts: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS UTC``, truncating fractional seconds."""
    csv_options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss 'UTC'"}
    return F.when(ts.isNotNull(), F.to_csv(F.struct(ts), csv_options))


def parse_utc_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS`` as UTC, returning null for any other input."""
    return F.when(
        text.rlike(_NAIVE_TIME_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )


def parse_offset_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an offset to second precision; other input returns null."""
    extended = F.regexp_replace(text, _OFFSET_TIME_PATTERN, "$1-$2-$3T$4:$5:$6$7")
    with_seconds = F.regexp_replace(extended, r":(?=[Z+-])", ":00")
    return F.when(text.rlike(_OFFSET_TIME_PATTERN), with_seconds.try_cast("timestamp"))
