"""Expressions for timestamps without a time zone (`timestamp_ntz`).

`date_format`, `timestampdiff` and `to_timestamp` apply the session time zone and shift timestamps
that fall in a daylight-saving gap, so these expressions use only casts and subtraction.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, substring_index, when

# yyyy-MM-dd HH:mm:ss, the only timestamp format accepted in the exports.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_SECONDS_PER_DAY = 86_400


def parse_timestamp(text: Column) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss string, returning null for other formats and invalid dates."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def timestamp_literal(value: date) -> Column:
    """Build a timestamp literal, treating a date as midnight on that day."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count 24-hour days from start to end, rounding down: 23 hours gives 0, -1 hour gives -1."""
    return floor((end - start).cast("bigint") / _SECONDS_PER_DAY).cast("int")
