"""Strict JSON parsing. Values that don't match the expected type become null.

Spark's built-in conversions are too lenient for financial data: they coerce a number to a string,
``true`` to 1 and ``21:30`` to a timestamp on the current date, and they ignore trailing content.
"""

from __future__ import annotations

# Accept only standard JSON, with no length limit on strings or numbers.
STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '2147483647', 'maxNumLen', '2147483647')"""
PLAIN_DECIMAL = r"^-?\d+(\.\d+)?\z"
# Numeric fields that would be parsed as doubles: those with an exponent or a very long fraction.
INEXACT_NUMBER = r":\s*+-?\d++(?:\.\d{24}|(?:\.\d++)?[eE])"
TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"


def parse_with_checksum(text: str) -> str:
    """Parse ``text`` with its checksum appended, for ``extract_verified_array`` to verify.

    The parser reaches the checksum only if the text is one complete value with no trailing content.
    """
    with_checksum = f"concat('[', {text}, ',[', xxhash64({text}), ']]')"
    return f"from_json({with_checksum}, 'array<array<variant>>', {STRICT_JSON_OPTIONS})"


def extract_verified_array(parsed: str, text: str) -> str:
    """Return the elements of ``text`` as variants, or null if it isn't a well-formed JSON array."""
    checksum = f"try_cast(get(get({parsed}, 1), 0) AS bigint)"
    return f"IF({checksum} = xxhash64({text}), get({parsed}, 0), NULL)"


def parse_json_array(text: str) -> str:
    """Parse a JSON array into variants, assuming it is well-formed."""
    return f"from_json({text}, 'array<variant>', {STRICT_JSON_OPTIONS})"


def json_type(value: str) -> str:
    """Return the JSON type: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    return f"""CASE substring_index(schema_of_variant({value}), '<', 1)
        WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null'
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END"""


def extract_object_fields(value: str) -> str:
    """Return an object's fields as a map with case-sensitive keys, or null for a non-object."""
    return f"try_variant_get({value}, '$', 'map<string, variant>')"


def is_quoted(value: str) -> str:
    """Return whether a field is a JSON string, or null if the field is missing."""
    return f"(schema_of_variant({value}) = 'STRING')"


# Casting a variant is slow, so callers cast each field to a string once and pass it to the
# converters below, along with the result of ``is_quoted``.


def as_text(text: str, quoted: str) -> str:
    return f"IF({quoted}, {text}, NULL)"


def as_time(text: str, quoted: str) -> str:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp with up to six fractional digits."""
    return f"IF({quoted} AND {text} RLIKE r'{TIMESTAMP_PATTERN}', try_cast({text} AS timestamp_ntz), NULL)"


def as_money(text: str, quoted: str) -> str:
    """A number, bare or quoted, that fits ``decimal(14,2)`` once taken to the nearest cent."""
    return _if_numeric(text, quoted, f"try_cast({text} AS decimal(14,2))")


def as_integer(text: str, quoted: str) -> str:
    """Parse a quoted or unquoted whole number as a 32-bit integer."""
    decimal_value = f"try_cast({text} AS decimal(38,28))"
    int_from_decimal = (
        f"IF({decimal_value} % 1 = 0, try_cast({decimal_value} AS int), NULL)"
    )
    return _if_numeric(
        text, quoted, f"coalesce(try_cast({text} AS int), {int_from_decimal})"
    )


def _if_numeric(text: str, quoted: str, cast_expr: str) -> str:
    return f"IF(NOT {quoted} OR {text} RLIKE r'{PLAIN_DECIMAL}', {cast_expr}, NULL)"
