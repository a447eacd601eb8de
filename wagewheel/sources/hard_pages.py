"""Fallback parser for the rare pages where Spark's JSON parser fails or would lose precision.

Spark rejects very deep nesting and very long keys, and parses numbers with an exponent as
doubles. This module validates a page without recursion and returns each record flattened.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

# The tokens of standard JSON (RFC 8259).
TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+(?:(?P<mark>[\[\]{}:,])
    |(?P<text>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
    |(?P<plain>true|false|null|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?))""",
    re.VERBOSE,
)
VALUE_START_TOKENS = {"[", "{", "text", "plain"}
CLOSING_BRACKETS = {"[": "]", "{": "}"}
NUMBER_PATTERN = re.compile(r"(-?[0-9.]+)(?:[eE]([+-]?)0*([0-9]+))?")
# At this scale, a decimal with precision 38 can hold every valid value.
PLACES = 24
ELEMENTS_TYPE = pa.list_(
    pa.struct(
        {"content": pa.string(), "names": pa.list_(pa.string()), "flat": pa.string()}
    )
)


def split_page(body: Column) -> Column:
    """Return the elements of ``body``, or null if it is not a well-formed JSON array.

    Each element has its raw ``content``. An object also has its field ``names``, and their values
    as the JSON array ``flat``, with nested containers emptied and numbers in fixed-point notation.
    """

    @arrow_udf(from_arrow_type(ELEMENTS_TYPE))
    def split(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_elements(body) for body in bodies.to_pylist()], ELEMENTS_TYPE
        )

    return split(make_valid_utf8(body))


def _parse_elements(body: str | None) -> list[tuple] | None:
    if body is None or not body.lstrip().startswith("["):
        return None
    elements, fields, key = [], {}, None
    try:
        for depth, is_key, text in _iter_shallow_values(body):
            if is_key:
                key = json.loads(text).encode(errors="replace").decode()
            elif depth == 2:
                fields[key] = _flatten_value(text)
            else:
                flat = list(fields), f"[{','.join(fields.values())}]"
                elements.append(
                    (text, *flat) if text.startswith("{") else (text, None, None)
                )
                fields = {}
    except ValueError:
        return None
    return elements


def _iter_shallow_values(body: str) -> Iterator[tuple[int, bool, str]]:
    """Yield each key and value at depth 1 or 2 as it ends. Raise ``ValueError`` on invalid JSON."""
    stack: list[int] = []
    expected = VALUE_START_TOKENS
    is_key = False
    pos = 0
    while expected:
        token = TOKEN_PATTERN.match(body, pos)
        if token is None or (kind := token["mark"] or token.lastgroup) not in expected:
            raise ValueError(f"no JSON at character {pos}")
        start, pos = token.span(token.lastgroup)
        if kind in CLOSING_BRACKETS:
            stack.append(start)
        if kind in ("[", "{", ",", ":"):
            is_key = kind != ":" and body[stack[-1]] == "{"
            expected = ({"text"} if is_key else VALUE_START_TOKENS) | {
                CLOSING_BRACKETS.get(kind)
            }
            continue
        if kind in CLOSING_BRACKETS.values():
            start, is_key = stack.pop(), False
        if 0 < len(stack) <= 2:
            yield len(stack), is_key, body[start:pos]
        expected = (
            {":"} if is_key else stack and {",", CLOSING_BRACKETS[body[stack[-1]]]}
        )
    if body[pos:].strip(" \t\r\n"):
        raise ValueError(f"more follows character {pos}")


def _flatten_value(value: str) -> str:
    """Empty containers and truncate numbers, with a sticky digit to preserve rounding to cents."""
    if value[0] in CLOSING_BRACKETS:
        return value[0] + CLOSING_BRACKETS[value[0]]
    if not (match := NUMBER_PATTERN.fullmatch(value)):
        return value
    mantissa, sign, exponent = match.groups("0")
    number = Decimal(
        f"{mantissa}e{sign}{min(int(exponent[:12]), len(mantissa) + 2 * PLACES)}"
    )
    integer_part, _, fraction = f"{number:f}".partition(".")
    sticky_digit = "1" if fraction[PLACES - 1 :].strip("0") else "0"
    return f"{integer_part}.{fraction[: PLACES - 1]}{sticky_digit}"
