"""Minutes played written as 'm:ss' text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minutes and two-digit seconds 00-59, surrounding white space allowed.
MINUTES_PATTERN = r"^\s*([0-9]+):([0-5][0-9])\s*$"
BLANK_PATTERN = r"^\s*$"


def is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(BLANK_PATTERN)


def minutes_to_seconds(text: Column) -> Column:
    """Seconds of an 'm:ss' value; NULL for NULL, blank or unreadable text."""
    ok = text.rlike(MINUTES_PATTERN)
    mins = F.regexp_extract(text, MINUTES_PATTERN, 1).try_cast("bigint")
    secs = F.regexp_extract(text, MINUTES_PATTERN, 2).try_cast("bigint")
    return F.when(ok, F.try_add(F.try_multiply(mins, F.lit(60)), secs)).cast("bigint")


def minutes_readable(text: Column) -> Column:
    """False only for non-blank text that is not of the 'm:ss' form."""
    return is_blank(text) | text.rlike(MINUTES_PATTERN)
