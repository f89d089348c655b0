"""Turn raw lines into log records and enrich them.

A *record* is a raw line that contains a match of the line pattern; its clock,
level and message are the pattern's groups 1 to 3. Lines without a match
(stack traces, blank lines, TRACE or lower-case levels, logger-name layouts)
are not records.

Every derived column is produced inside a one-row ``inline(array(struct(..)))``
generator. Catalyst does not push filters through a generator, so a filter on
``level`` or ``second_of_day`` never re-evaluates the regular expression that
produced it: each pattern runs once per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import columns as C
from logsift.functions.patterns import DETECT_PATTERN, ESCAPE, LINE_PATTERN, SEPARATOR, anchored_line_pattern

# Columns of a raw shipped line that travel with each record.
LINE_COLUMNS = ("host", "file_path", "line_no", "shipped_at")


def _generate(df: DataFrame, **exprs: Column) -> DataFrame:
    """Append columns through a one-row generator so filters stay above them."""
    fields = [e.alias(name) for name, e in exprs.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def parse_records(lines: DataFrame, line_pattern: str = LINE_PATTERN, keep=None,
                  keep_value: bool = False) -> DataFrame:
    """Records of `lines` (column `value`): keep columns plus clock, level, message.

    The clock keeps its trailing space (group 1 is greedy); the message stops
    before a line terminator, so a trailing carriage return is not part of it.
    A message holding a second `[x] LEVEL - ` marker takes that level, because
    the last marker wins. Repeated lines give repeated records. `keep_value`
    keeps the raw line as `value`.
    """
    keep = [c for c in (LINE_COLUMNS if keep is None else keep) if c in lines.columns and c != "value"]
    out = lines.select(*keep, "value", F.inline(record_groups("value", line_pattern)))
    out = out.where(F.col("is_record")).drop("is_record")
    return out if keep_value else out.drop("value")


def record_groups(value: str, line_pattern: str = LINE_PATTERN) -> Column:
    """Groups 1 to 3 of the line pattern, found in a single search; for use with `inline`.

    An array with one struct: `is_record`, and `clock`, `level` and `message`,
    which are "" without a match. The search replaces the match by its groups
    between separators, and a split takes them apart. A separator or escape
    character in the value itself is escaped before and restored afterwards;
    both are control characters, which the pattern treats like any letter.
    """
    escaped = F.replace(F.replace(F.col(value), F.lit(ESCAPE), F.lit(ESCAPE + "0")), F.lit(SEPARATOR), F.lit(ESCAPE + "1"))
    parted = F.regexp_replace(escaped, anchored_line_pattern(line_pattern), SEPARATOR.join(["", "$1", "$2", "$3", ""]))

    def group(parts: Column, i: int) -> Column:
        part = F.replace(F.get(parts, F.lit(i)), F.lit(ESCAPE + "1"), F.lit(SEPARATOR))
        return F.coalesce(F.replace(part, F.lit(ESCAPE + "0"), F.lit(ESCAPE)), F.lit(""))

    return F.transform(F.array(F.split(parted, SEPARATOR)), lambda parts: F.struct(
        (F.size(parts) > 1).alias("is_record"), group(parts, 1).alias("clock"), group(parts, 2).alias("level"),
        group(parts, 3).alias("message")))


def unparsed_lines(lines: DataFrame, line_pattern: str = LINE_PATTERN) -> DataFrame:
    """Raw lines that are not records, columns unchanged (the complement of parse_records)."""
    parsed = lines.select("*", F.inline(record_groups("value", line_pattern)).alias("_is_record", "_c", "_l", "_m"))
    return parsed.where(~F.col("_is_record")).select(*lines.columns)


def with_second_of_day(records: DataFrame) -> DataFrame:
    """Add `second_of_day` (null for an unreadable clock); a no-op when present."""
    if "second_of_day" in records.columns:
        return records
    return _generate(records, second_of_day=C.second_of_day("clock"))


def with_match(records: DataFrame, detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Add `matched`: the leftmost detect-pattern match in the message, or null.

    Only the first match counts (a message counts once). A no-op when present.
    """
    if "matched" in records.columns:
        return records
    raw = _generate(records, _match=F.regexp_extract("message", detect_pattern, 0))
    # The default pattern cannot match the empty string, so "" means no match;
    # a custom pattern is checked with rlike to tell an empty match from none.
    if detect_pattern == DETECT_PATTERN:
        found = F.col("_match") != ""
    else:
        found = F.col("message").rlike(detect_pattern)
    return raw.withColumn("matched", F.when(found, F.col("_match"))).drop("_match")


def timed(records: DataFrame, on_bad_clock: str = "skip") -> DataFrame:
    """Records whose clock is readable; with `on_bad_clock="error"`, an unreadable one fails the job."""
    if on_bad_clock not in ("skip", "error"):
        raise ValueError(f"on_bad_clock must be 'skip' or 'error', got {on_bad_clock!r}")
    df = with_second_of_day(records)
    if on_bad_clock == "error":
        bad = F.raise_error(F.concat(F.lit("unreadable clock: "), F.col("clock"))).cast("bigint")
        return df.withColumn("second_of_day", F.coalesce("second_of_day", bad))
    return df.where(F.col("second_of_day").isNotNull())


def matching(records: DataFrame, detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """Records whose message holds the detect pattern, with `matched` added."""
    return with_match(records, detect_pattern).where(F.col("matched").isNotNull())


def matching_timed(records: DataFrame, detect_pattern: str = DETECT_PATTERN,
                   on_bad_clock: str = "skip") -> DataFrame:
    """Matching records with a readable clock: the input of every timed histogram."""
    return timed(matching(records, detect_pattern), on_bad_clock)


def filter_levels(records: DataFrame, levels=("ERROR",)) -> DataFrame:
    """Records whose level is one of `levels`, compared exactly; an empty set keeps nothing."""
    levels = list(levels)
    if not levels:
        return records.where(F.lit(False))
    return records.where(F.col("level").isin(levels))


def with_bins(records: DataFrame, interval: int = 60) -> DataFrame:
    """Add `bin_start` for tumbling bins of `interval` seconds over the time of day."""
    return records.withColumn("bin_start", C.bin_start("second_of_day", C.check_interval(interval)))


def with_day(df: DataFrame) -> DataFrame:
    """Add `day`, the date of the first yyyy-mm-dd segment of `file_path` (null when none)."""
    if "day" in df.columns:
        return df
    return df.withColumn("day", C.path_day("file_path"))


def with_event_time(records: DataFrame) -> DataFrame:
    """Add `day` and `event_at` = day + second_of_day (UTC), null when either is null."""
    df = with_day(with_second_of_day(records))
    return df.withColumn("event_at", C.event_time("day", "second_of_day"))


def parsed_corpus(lines: DataFrame, line_pattern: str = LINE_PATTERN,
                  detect_pattern: str = DETECT_PATTERN) -> DataFrame:
    """The full record table: line columns, clock, level, message, second_of_day, matched."""
    recs = with_match(with_second_of_day(parse_records(lines, line_pattern)), detect_pattern)
    keep = [c for c in LINE_COLUMNS if c in recs.columns]
    return recs.select(*keep, "clock", "level", "message", "second_of_day", "matched")
