"""Constraint validation for tables that can't enforce constraints themselves.

A rule is a name and a SQL condition that is true for an invalid row. As with a ``CHECK``
constraint, a condition that evaluates to null is not a violation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wagewheel.operators.grouping import summarize

Rules = Mapping[str, str]

REJECTION_COLUMN = "rejection"
LOSSLESS_JSON_OPTIONS = "map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', 'ignoreNullFields', 'false')"


class ConstraintViolation(ValueError):
    """Raised when rows violate a rule in a job configured to fail rather than quarantine them."""

    offenders: Mapping[str, int] = {}

    @classmethod
    def of(cls, table_name: str, rule_counts: Mapping[str, int]) -> ConstraintViolation:
        """Build the error from counts of invalid rows, grouped by the first rule each violates."""
        summary = ", ".join(
            f"{rule} ({count})" for rule, count in sorted(rule_counts.items())
        )
        violation = cls(f"rows for {table_name} break rules: {summary}")
        violation.offenders = dict(rule_counts)
        return violation


def not_null(*columns: str) -> dict[str, str]:
    return {f"null_{column}": f"{column} IS NULL" for column in columns}


def not_negative(*columns: str) -> dict[str, str]:
    return {f"negative_{column}": f"{column} < 0" for column in columns}


def fits_types(column_types: Mapping[str, str]) -> dict[str, str]:
    """Return rules that reject values that can't be cast to their column's target type."""
    return {
        f"overflow_{column}": f"{column} IS NOT NULL AND try_cast({column} AS {dtype}) IS NULL"
        for column, dtype in column_types.items()
    }


def flag_invalid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Add a ``rejection`` column with the first violated rule and the row as JSON, null if valid.

    No rows are dropped. A warehouse write quarantines the flagged rows in the same pass that
    writes the valid ones.
    """
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in rules.items()
    )
    row_json = f"to_json(struct({', '.join(df.columns)}), {LOSSLESS_JSON_OPTIONS})"
    rejection = (
        f"IF(_reason IS NULL, NULL, struct(_reason AS reason, {row_json} AS content))"
    )
    flagged = df.selectExpr("*", f"CASE {cases} END AS _reason")
    return flagged.selectExpr(
        "* EXCEPT (_reason)", f"{rejection} AS {REJECTION_COLUMN}"
    )


def violated_rules_expr(rules: Rules) -> str:
    """Return a SQL expression for an array of the names of all rules a row violates."""
    arrays = ", ".join(
        f"IF({condition}, array('{name}'), array())"
        for name, condition in rules.items()
    )
    return f"concat({arrays})"


def find_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per input row and violated ``rule``."""
    return df.selectExpr("*", f"explode({violated_rules_expr(rules)}) AS rule")


def require_unique(df: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise ``ConstraintViolation`` if ``df`` contains a null or duplicate ``key``."""
    is_null = " OR ".join(f"{column} IS NULL" for column in key)
    invalid_keys = summarize(df, key, "count(*) AS copies").filter(
        f"copies > 1 OR {is_null}"
    )
    if violation := invalid_keys.first():
        raise ConstraintViolation(
            f"{table_name} has a null or repeated key: {violation.asDict()}"
        )
