"""Stand-ins for the private parts of log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Account numbers, session keys of ten hexadecimal digits, and network addresses.
PRIVATE_PATTERN = (r"(?<=account )[0-9]+|(?<![0-9A-Za-z])[0-9a-f]{10}(?![0-9A-Za-z])"
                   r"|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])")


def pseudonymised(text: str | Column, secret: str, pattern: str = PRIVATE_PATTERN) -> Column:
    """`text` with each match of `pattern` as `<...>`, a keyed hash that is the same wherever the match is the same.

    Everything between the matches stays as it is. The hash is the start of the SHA-256 of `secret` and the match.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    # An empty match at the very start does not split the text.
    between = F.when(F.size(between) > F.size(found), between).otherwise(F.concat(F.array(F.lit("")), between))
    stand_ins = F.transform(found, lambda m: F.concat(F.lit("<"), F.sha2(F.concat(F.lit(secret), m), 256).substr(1, 16), F.lit(">")))
    return F.array_join(F.zip_with(between, stand_ins, lambda b, s: F.concat(b, F.coalesce(s, F.lit("")))), "")
