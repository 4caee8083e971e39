"""Spark expressions that run in time linear in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    decode,
    encode,
    lit,
    substr,
    substring,
    transform,
    zip_with,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once however often `func` references it."""
    return transform(array(value), func)[0]


def substrings(text: Column, starts: Column, ends: Column) -> Column:
    """Extract substrings by zero-based, end-exclusive code point offsets.

    `substring` scans a string from the start on every call. Encoding to fixed-width UTF-32 allows
    random access instead.
    """

    def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
        segment = substring(encoded, 4 * start + 1, 4 * (end - start))
        # Prepend a space so the segment's first character isn't decoded as a byte order mark.
        padded = concat(lit(" ".encode("utf-32-be")), segment)
        return substr(decode(padded, "UTF-32"), lit(2))

    return bind_once(
        encode(text, "UTF-32"),
        lambda encoded: zip_with(
            starts, ends, lambda start, end: slice_utf32(encoded, start, end)
        ),
    )
