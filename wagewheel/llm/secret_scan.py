"""Secret scanning that separates leaks from examples by how widely a value occurs in the corpus.

An example key from documentation appears across many repositories and owners, while a real key is
confined to its owner. Values are compared by SHA-256; counts and findings never contain plaintext.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    isnull,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from wagewheel.llm.tables import materialize_with_row_id, unnest_columns, nest_columns
from wagewheel.llm.tasks import configure_executors
from wagewheel.llm.words import sanitize_text
from wagewheel.operators.grouping import union_by_name, summarize
from wagewheel.operators.joins import lookup_join


class Rule(NamedTuple):
    """A detection rule. Its last group, or full match, is a candidate if at least ``shortest`` long."""

    kind: str
    pattern: str
    shortest: int = 1


# Patterns that are reported regardless of verdict.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented token formats and broader patterns, reported only when classified as live.
EXTENDED_RULES = (
    Rule(
        "vendor",
        r"\b(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{16,}",
    ),
    Rule("jwt", r"(?:^|[^\w-])(eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,})"),
    Rule("bearer", r"\bBearer +([\w+/.=~-]{20,})"),
    Rule("url", r"://[^ \t\r\n:/@]+:([^ \t\r\n:/@]{6,})@"),
    Rule("private_key", r"PRIVATE KEY-----\r?\n([A-Za-z0-9+/=\r\n]{32,})-----END"),
    Rule("random", r"[A-Za-z0-9+/]{32,}={0,2}"),
)
RULES = BASE_RULES + EXTENDED_RULES
ANY_RULE = "|".join(f"(?:{rule.pattern})" for rule in RULES)
PLACEHOLDER = re.compile(r"example|changeme|placeholder|your[_-]|x{6}", re.IGNORECASE)
MIN_ENTROPY_BITS = 4.0

CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "rule": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "plausible": pa.bool_(),
            "digest": pa.binary(),
            "match_start": pa.int32(),
        }
    )
)


@dataclass(frozen=True)
class Ownership:
    """SQL expressions for a document's repository and owner, and thresholds for example values.

    By default each distinct text counts as one repository, so that a mirrored leak isn't classified
    as an example. All null repositories count as one, and so do all null owners.
    """

    repository: str = "md5(text)"
    owner: str = "source"
    example_repositories: int = 10
    example_owners: int = 5


def scan_secrets(docs: DataFrame, ownership: Ownership = Ownership()) -> DataFrame:
    """Add a ``secrets`` array of findings in each row's full ``text``, sorted by start, then rule.

    Each finding has a ``kind``, a ``start`` and exclusive ``end`` in code points, counts of the
    ``repositories`` and ``owners`` with that value, and a ``verdict``: ``example`` if both counts
    reach their thresholds, else ``placeholder`` if the value is implausible, else ``live``. The span
    covers the value; ``match_start`` is the start of the full match (the name, for an assignment).

    Null and empty texts have no findings. Duplicate rows are kept but count once towards those
    counts. All columns are preserved, except that an existing ``secrets`` is replaced. Empty input
    returns no rows. Only rows with candidates are shuffled; the others are read twice instead.
    """
    return unnest_columns(_scan(docs, ownership), "secrets")


def redact_secrets(
    docs: DataFrame,
    ownership: Ownership = Ownership(),
    mask: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each live secret in ``text`` with ``mask``, preserving all rows and columns.

    Overlapping secrets share one mask. ``length_column``, if present, is updated to the new length
    in code points. Rows without a live secret, including those with null text, are unchanged.
    """

    @arrow_udf("string")
    def mask_secrets(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), secrets.to_pylist())
        results = [
            text and mask.join(_split_around_secrets(text, spans))
            for text, spans in pairs
        ]
        return pa.array(results, pa.string())

    live_secrets = expr("filter(secrets, secret -> secret.verdict = 'live')")
    redacted_text = mask_secrets(
        when(size(live_secrets) > 0, sanitize_text("row.text")), live_secrets
    )
    redacted_row = col("row").withField("text", col("mended"))
    if length_column in docs.columns:
        length = F.length("mended").cast(docs.schema[length_column].dataType)
        redacted_row = redacted_row.withField(f"`{length_column}`", length)
    scanned = _scan(docs, ownership).withColumn("mended", redacted_text)
    return unnest_columns(
        scanned.withColumn(
            "row", when(isnull("mended"), col("row")).otherwise(redacted_row)
        )
    )


def _scan(docs: DataFrame, ownership: Ownership) -> DataFrame:
    configure_executors(docs.sparkSession)
    scanned = nest_columns(
        docs,
        repository=expr(ownership.repository),
        owner=expr(ownership.owner),
        candidates=_find_candidates("text"),
    )
    flagged_docs = materialize_with_row_id(scanned.where("size(candidates) > 0"))
    candidates = flagged_docs.selectExpr(
        "row_id", "repository", "owner", "inline(candidates)"
    )
    digest_counts = summarize(
        candidates,
        ["digest"],
        "count(DISTINCT struct(repository)) AS repositories",
        "count(DISTINCT struct(owner)) AS owners",
    )
    is_example = (col("repositories") >= ownership.example_repositories) & (
        col("owners") >= ownership.example_owners
    )
    verdict = when(is_example, "example").when(col("plausible"), "live")
    classified = lookup_join(candidates, digest_counts, "digest").withColumn(
        "verdict", verdict.otherwise("placeholder")
    )
    secrets = summarize(
        classified.where(f"rule < {len(BASE_RULES)} OR verdict = 'live'"),
        ["row_id"],
        "sort_array(collect_list(struct(start, rule,"
        " struct(kind, start, end, repositories, owners, verdict, match_start) AS secret"
        "))).secret AS secrets",
    )
    all_docs = union_by_name(
        lookup_join(flagged_docs, secrets, "row_id"),
        scanned.where("size(candidates) = 0"),
    )
    return all_docs.select("row", coalesce("secrets", array()).alias("secrets"))


def _find_candidates(text_column: str) -> Column:
    @arrow_udf(from_arrow_type(CANDIDATES_TYPE))
    def extract_candidates(texts: pa.Array) -> pa.Array:
        has_match = pc.match_substring_regex(texts, ANY_RULE).to_pylist()
        candidates = [
            list(_iter_rule_matches(t.as_py())) if matched else []
            for t, matched in zip(texts, has_match)
        ]
        return pa.array(candidates, CANDIDATES_TYPE)

    # Mark the UDF nondeterministic so Spark doesn't run it once for a filter and again for the column.
    return extract_candidates.asNondeterministic()(sanitize_text(text_column))


def _iter_rule_matches(text: str) -> Iterator[tuple]:
    for rule_idx, rule in enumerate(RULES):
        for match in re.finditer(rule.pattern, text, re.ASCII):
            start, end = match.span(match.lastindex or 0)
            value = text[start:end]
            if len(value) >= rule.shortest:
                digest = hashlib.sha256(value.encode()).digest()
                yield start, rule_idx, end, rule.kind, _is_plausible_secret(
                    rule, value
                ), digest, match.start()


def _is_plausible_secret(rule: Rule, value: str) -> bool:
    char_counts = Counter(value)
    if len(char_counts) < 4 or PLACEHOLDER.search(value):
        return False
    if rule.kind != "random":
        return True
    entropy = -sum(n * math.log2(n / len(value)) for n in char_counts.values()) / len(
        value
    )
    has_all_char_classes = all(
        any(map(predicate, char_counts))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )
    return (
        has_all_char_classes
        and entropy >= MIN_ENTROPY_BITS
        and char_counts["/"] * 12 <= len(value)
    )


def _split_around_secrets(text: str, secrets: list[dict]) -> Iterator[str]:
    """Yield the substrings of ``text`` before, between and after the secrets, merging overlaps."""
    max_end = None
    for secret in secrets:
        if max_end is None or secret["start"] > max_end:
            yield text[max_end : secret["start"]]
        max_end = max(max_end or 0, secret["end"])
    yield text[max_end:]
