"""The request schema: what a JSON body must hold, and what its absent members stand for.

`from_json` alone is not strict enough: it ignores text after the first value, skips over errors
inside members, and can't tell an absent member from a null one, nor a number from its text. So it
gets only the *plain* bodies, which a pattern has proved to be flat objects that break no rule. The
few others go to a strict reader in Python.
"""

import json
import math
import re
import sys
from decimal import Decimal
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    from_json,
    is_valid_utf8,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cartscore.functions.regions import UNKNOWN_REGION
from cartscore.schemas import MEASURES, PARSED_REQUEST_SCHEMA, CUSTOMER_KEY

# Tasks get this module's code with their closure, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The members of a request, in the order in which they are checked.
REQUEST_FIELDS = (CUSTOMER_KEY, *MEASURES, "region")

# What an absent member stands for. The person has no default and must be sent.
REQUEST_DEFAULTS = {
    **dict.fromkeys(MEASURES, 0.0),
    "total_ordenes": 1,
    "score_promedio_historico": 3.0,
    "region": UNKNOWN_REGION,
}

# ASCII digits with an optional sign, point, exponent and surrounding spaces.
_DECIMAL_PATTERN = re.compile(
    r" *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+", re.ASCII
)

_STRING_OR_BRACKET_PATTERN = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[][{}])', re.DOTALL)


def _build_flat_body_pattern() -> str:
    """Java's pattern for a flat JSON object whose known members have their most usual type."""
    gap = r"[ \t\n\r]*+"
    characters = r'[^"\\\x00-\x1F]++'
    text = rf'"(?:{characters}|\\["\\/bfnrt]|\\u(?![dD][89a-fA-F])\p{{XDigit}}{{4}})*+"'
    whole = r"-?+(?:0|[1-9]\d{0,17}+)"
    number = rf"{whole}(?:\.\d{{1,30}}+)?+(?:[eE][+-]?+\d\d?+)?+"
    values = {
        f"(?:{'|'.join(MEASURES[1:])})": number,
        f"(?:{CUSTOMER_KEY}|region)": text,
        "total_ordenes": whole,
        f'(?!(?:{"|".join(REQUEST_FIELDS)})"){characters}': f"(?:{text}|{number}|true|false|null)",
    }
    member = "|".join(f'"{name}"{gap}:{gap}{value}' for name, value in values.items())
    return rf'\A{gap}\{{{gap}(?:(?:{member}){gap}(?:,{gap}(?=")|(?=\}})))++\}}{gap}\z'


def parse_flat_body(body: str) -> Column:
    """The members of a plain body, null where absent; null for any other body."""
    types = StructType([PARSED_REQUEST_SCHEMA[name] for name in REQUEST_FIELDS])
    is_plain = is_valid_utf8(body) & col(body).rlike(_build_flat_body_pattern())
    return from_json(when(is_plain, col(body)), types)


def with_parsed_body(requests: DataFrame) -> DataFrame:
    """Add `parsed`: the `status` and `bad_field`, the members and how many were `defaulted`.

    The status is `malformed` unless the body is exactly one JSON object, `invalid` if a member
    breaks its rule, with `bad_field` naming the first, and otherwise `ok`. Only then are the
    members filled, and none of them is null.
    """
    result_type = to_arrow_type(PARSED_REQUEST_SCHEMA)

    @arrow_udf(PARSED_REQUEST_SCHEMA)
    def read_bodies(bodies: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(
            parse_int=Decimal, parse_constant=_reject_json_constant
        )
        verdicts = [
            _read(data, decoder) for data in [b"", *bodies.drop_null().to_pylist()]
        ]
        present = bodies.is_valid().to_numpy(zero_copy_only=False)
        return pa.array(verdicts, result_type).take(np.cumsum(present) * present)

    plain = col("plain")
    decided = plain[CUSTOMER_KEY].isNotNull()
    accepted = struct(
        lit("ok"),
        lit(None),
        *(
            coalesce(plain[name], lit(REQUEST_DEFAULTS.get(name)))
            for name in REQUEST_FIELDS
        ),
        expr(" + ".join(f"int(plain.{name} IS NULL)" for name in REQUEST_DEFAULTS)),
    )
    # Left deterministic, the call would be copied into later filters and so be made twice.
    strict = read_bodies.asNondeterministic()(
        when(~decided, col("body").cast("binary"))
    )
    parsed = when(decided, accepted.cast(PARSED_REQUEST_SCHEMA)).otherwise(strict)
    tried = requests.withColumn("plain", parse_flat_body("body"))
    return tried.withColumn("parsed", parsed).drop("plain")


def _decode_json(text: str, decoder: json.JSONDecoder) -> Any:
    try:
        return decoder.decode(text)
    except RecursionError:
        return decoder.decode(_collapse_nested_json(text, decoder))


def _collapse_nested_json(text: str, decoder: json.JSONDecoder) -> str:
    """Check nested values from the inside out, and replace each by an empty array."""
    levels: list[list[str]] = [[]]
    for piece in _STRING_OR_BRACKET_PATTERN.split(text):
        if piece in ("[", "{"):
            levels.append([])
        levels[-1].append(piece)
        if piece in ("]", "}") and len(levels) > 2:
            decoder.decode("".join(levels.pop()))
            levels[-1].append("[]")
    if len(levels) > 2:
        raise ValueError("A bracket is never closed.")
    return "".join(piece for level in levels for piece in level)


def _read(body: bytes, decoder: json.JSONDecoder) -> tuple:
    try:
        sent = _decode_json(body.decode(), decoder)
    except ValueError:
        sent = None
    if not isinstance(sent, dict):
        return "malformed", None, *_NULL_PROFILE
    values = [rule(sent.get(name, default)) for name, rule, default in _FIELD_SPECS]
    if None in values:
        return "invalid", REQUEST_FIELDS[values.index(None)], *_NULL_PROFILE
    return "ok", None, *values, len(REQUEST_DEFAULTS.keys() - sent.keys())


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


def _parse_string(value: Any) -> str | None:
    """A string. An escape that names half a character becomes a question mark."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def _parse_number(value: Any) -> float | None:
    """A finite number, bare or in quotes, or a boolean."""
    if isinstance(value, str) and not _DECIMAL_PATTERN.fullmatch(value):
        return None
    try:
        number = float(value)
    except TypeError:
        return None
    return number if math.isfinite(number) else None


def _parse_integer(value: Any) -> int | None:
    """A `_number` that is whole and fits 64 bits. A large one keeps all its digits."""
    number = _parse_number(value)
    if number is None:
        return None
    exact = number if abs(number) < 2**53 else Decimal(value)
    whole = int(exact)
    return whole if whole == exact and -(2**63) <= whole < 2**63 else None


_PARSER_OVERRIDES = {
    CUSTOMER_KEY: _parse_string,
    "total_ordenes": _parse_integer,
    "region": _parse_string,
}
_FIELD_SPECS = [
    (name, _PARSER_OVERRIDES.get(name, _parse_number), REQUEST_DEFAULTS.get(name))
    for name in REQUEST_FIELDS
]
_NULL_PROFILE = (None,) * (len(REQUEST_FIELDS) + 1)
