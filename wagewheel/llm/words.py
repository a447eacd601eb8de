"""SQL expressions for word-level text processing. Null text is treated as empty."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect.

    Spark doesn't validate its strings, and one invalid byte would otherwise fail a Python task.
    """
    return coalesce(make_valid_utf8(text), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark doesn't eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), body)[0]


def word_count(text: Column | str) -> Column:
    return regexp_count(sanitize_text(text), lit(WORD_PATTERN)).cast("long")


def shingle_hashes(text: Column | str, width: int) -> Column:
    """Return a 64-bit hash of each shingle of ``width`` lowercased words.

    Text with fewer than ``width`` words produces a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - width + 1, lit(1)))
        return transform(starts, lambda start: xxhash64(F.slice(words, start, width)))

    return let(
        regexp_extract_all(lower(sanitize_text(text)), lit(WORD_PATTERN), 0),
        hash_shingles,
    )
