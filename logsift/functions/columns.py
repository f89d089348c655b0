"""Column expressions for time of day, bins, labels, file-path dates and threads.

Each function returns a Spark ``Column`` built from built-in expressions, so it
runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# CLOCK_PATTERN with hours, minutes and seconds captured as one group `h:m:s`.
_CLOCK_HMS = r"^[ \t]*((?:[01]?\d|2[0-3]):(?:[0-5]?\d):(?:[0-5]?\d))\.\d{1,3}(?:\D|$)"

# A path segment that is exactly yyyy-mm-dd; the leftmost one is the first.
_DATED_SEGMENT = r"(?:^|/)(\d{4}-\d{2}-\d{2})(?:/|$)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_interval(interval: int) -> int:
    """Reject anything but a positive whole number of seconds."""
    if isinstance(interval, bool) or not isinstance(interval, int) or interval <= 0:
        raise ValueError(f"interval must be a positive whole number of seconds, got {interval!r}")
    return interval


def second_of_day(clock: str | Column) -> Column:
    """h*3600 + m*60 + s of a readable clock, else null.

    The clock is read once with one regular expression; the `h:m:s` text is
    folded left to right as base-60 digits, so the regex result is used once.
    """
    hms = F.regexp_extract(_col(clock), _CLOCK_HMS, 1)
    return F.aggregate(
        F.split(hms, ":"),
        F.lit(0).cast("bigint"),
        lambda acc, part: acc * 60 + part.try_cast("bigint"),
    )


def bin_start(seconds: str | Column, interval: int) -> Column:
    """Start of the tumbling bin [start, start + interval) holding `seconds`."""
    check_interval(interval)
    s = _col(seconds)
    return s - s % F.lit(interval).cast("bigint")


def clock_label(seconds: str | Column, millis: bool = True) -> Column:
    """Seconds from midnight shown as zero-padded `HH:MM:SS.000`, or `HH:MM:SS` without `millis`."""
    s = _col(seconds)
    return F.format_string("%02d:%02d:%02d" + ".000" * millis, F.floor(s / 3600), F.floor(s / 60) % 60, s % 60)


def path_day(file_path: str | Column) -> Column:
    """Date of the first path segment that is exactly yyyy-mm-dd, else null."""
    return F.try_to_date(F.regexp_extract(_col(file_path), _DATED_SEGMENT, 1), "yyyy-MM-dd")


def event_time(day: str | Column, seconds: str | Column) -> Column:
    """UTC instant `day + seconds`, null when either is null; independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("bigint") * SECONDS_PER_DAY + _col(seconds))


def minute_start(ts: str | Column) -> Column:
    """Instant truncated to its UTC minute."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 60) * 60)


def thread_name(value: str | Column) -> Column:
    """Text between the first `[` of the line and the first `]` after it; null when absent."""
    v = _col(value)
    open_at = F.instr(v, "[")
    close_at = F.call_function("locate", F.lit("]"), v, open_at + 1)
    return F.when((open_at > 0) & (close_at > 0), v.substr(open_at + 1, close_at - open_at - 1))
