"""Numeric expressions that never fail on dirty input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    expr,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

# ASCII digits with an optional sign, decimal point, exponent and surrounding spaces. A plain cast
# would also accept "NaN", "Infinity", "4d" and hexadecimal numbers.
DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def clip_lower(value: Column, lower: float) -> Column:
    """Clip a value to a lower bound. Unlike `greatest`, this preserves nulls."""
    return when(value < lower, lower).otherwise(value)


def to_cents(amount: str) -> Column:
    """Convert a monetary column to integer cents, so that sums are exact in any order."""
    return expr(f"CAST(rint({amount} * 100) AS BIGINT)")


def sum_money(amount: str) -> Column:
    """Sum a monetary column exactly, returning 0 for a group with no non-null values."""
    return coalesce(F.sum(to_cents(amount)), lit(0)) / 100


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability."""
    return 1 / (1 + exp(-logit))


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflowing on large values."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))
