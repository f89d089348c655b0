"""logsift: log analytics on Spark.

Raw application log lines become a structured record table (clock, level,
message, time of day, first detect-pattern match); reports, rankings,
delivery checks, rule evaluation, streaming aggregates and learned scores
are DataFrame transformations over that table, built from Spark's own
expressions so Catalyst plans them and executors run them.
"""

from logsift.functions.patterns import CLOCK_PATTERN, DETECT_PATTERN, LEVELS, LINE_PATTERN

__all__ = ["CLOCK_PATTERN", "DETECT_PATTERN", "LEVELS", "LINE_PATTERN"]
