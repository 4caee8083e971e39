"""Helpers for aliasing columns and building report rows."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, from_json, inline, lit, struct, when


def named(**columns: Column | str) -> list[Column]:
    """Alias each column or SQL expression with its keyword name."""
    return [
        expr(f"{column} AS `{name}`") if isinstance(column, str) else column.alias(name)
        for name, column in columns.items()
    ]


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into `rows`, given as mappings of names to columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    ]
    return inline(array(*structs))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal. `lit` would make several JVM calls per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def double_array_literal(values: Iterable[float]) -> Column:
    """Build a double array literal of any length."""
    return from_json(lit(json.dumps(list(values))), "array<double>")
