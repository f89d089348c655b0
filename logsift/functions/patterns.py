"""The regular expressions that define a log record.

All patterns are Java regular expressions, evaluated by Spark's own regex
functions (search semantics, as ``rlike`` and ``regexp_extract``).
"""

# Record layout `HH:mm:ss.SSS [thread] LEVEL - message`. Groups: 1 clock (greedy,
# keeps trailing space), 2 level, 3 message. Searched for, not fully matched.
LINE_PATTERN = r"(.*)\s*\[.*\]\s*(INFO|WARN|DEBUG|ERROR)\s*\-\s*(.*)"

# Control characters that part the groups of a match, and escape both in the text.
SEPARATOR, ESCAPE = "\u0002", "\u0001"

# Detect pattern: 5 to 15 three-character tokens of either shape.
DETECT_PATTERN = r"([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"

# A stack-trace line that names an exception; group 1 is its class with the package.
EXCEPTION_PATTERN = r"^\s*(?:Caused by: |Suppressed: )?((?:[A-Za-z_$][\w$]*\.)+[A-Za-z_$][\w$]*)(?::|\s*$)"

# A readable clock: hours 0-23, minutes and seconds 0-59, 1-3 fraction digits.
CLOCK_PATTERN = r"^[ \t]*([01]?\d|2[0-3]):([0-5]?\d):([0-5]?\d)\.\d{1,3}(\D|$)"

# The four record levels, case-sensitive, in report order.
LEVELS = ("DEBUG", "ERROR", "INFO", "WARN")

# Anything that can start a stored line: the start of the text or a position
# right after a Java line terminator. A leftmost search for LINE_PATTERN can only
# succeed at such a position (its leading `.*` would otherwise reach further
# left), so anchoring there gives the same match while sparing the engine a
# retry at every offset of a line that holds no record.
_LINE_START = "(?m)^"


def anchored_line_pattern(pattern: str = LINE_PATTERN) -> str:
    """Return the default line pattern anchored to line starts.

    Only the default pattern is anchored: the equivalence holds because it
    begins with `(.*)`. Custom patterns are returned unchanged.
    """
    if pattern == LINE_PATTERN:
        return _LINE_START + pattern
    return pattern
