"""Constraint checks for the warehouse: ranges, lengths, uniqueness, foreign keys and formulas."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wagewheel.functions.numbers import round_to_cents
from wagewheel.functions.times import time_of_day
from wagewheel.operators.deliveries import get_current_deliveries
from wagewheel.operators.grouping import union_by_name, summarize
from wagewheel.operators.joins import lookup_join
from wagewheel.operators.screening import (
    ConstraintViolation,
    Rules,
    violated_rules_expr,
    not_negative,
    not_null,
    require_unique,
    find_violations,
)
from wagewheel.plans.dimensions import deduplicate_snapshot
from wagewheel.policy import DEFAULT_POLICY, Policy
from wagewheel.schema import (
    COURIER_MONTH,
    DM_COURIER,
    DM_COURIER_LEDGER,
    DM_TIMESTAMPS,
    FCT_SALES,
    FOREIGN_KEYS,
    KEYED_TABLES,
    LEDGER_MEASURES,
    STG_COURIERS,
    STG_DELIVERIES,
    TEXT,
    Table,
)
from wagewheel.session import checkpoint_with_metrics, run_concurrently
from wagewheel.sources.warehouse import Tables, open_tables, output_warehouse

VALID_DELIVERIES = Table("stg", "deliveries_passing", STG_DELIVERIES.columns)
INVALID_DELIVERIES = Table(
    "stg", "deliveries_offending", {**STG_DELIVERIES.columns, "rule": TEXT}
)


def check_deliveries(
    tables: Tables, policy: Policy = DEFAULT_POLICY
) -> tuple[DataFrame, dict[str, int]]:
    """Return current deliveries with their violated rules in ``broken``, and a count per rule.

    Courier names are resolved as in the ledger: the stored name, falling back to the staged one.
    """
    rules = {
        "year_range": policy.bad_year("year(order_ts)"),
        **not_null("rate"),
        **not_negative("rate", "sum"),
        "negative_tip": "tip_sum < 0",
        "unknown_courier": "coalesce(stored_name, staged_name) IS NULL",
        "name_length": policy.long_name("coalesce(stored_name, staged_name)"),
    }
    stored_df = summarize(
        tables.read(DM_COURIER),
        ["object_id AS courier_id"],
        "min_by(courier_name, id) AS stored_name",
    )
    staged_df = deduplicate_snapshot(
        tables.read(STG_COURIERS), "courier_id", "staged_name"
    )
    current_df = get_current_deliveries(tables.read(STG_DELIVERIES))
    joined_df = lookup_join(
        current_df, stored_df.join(staged_df, "courier_id", "full"), "courier_id"
    )
    return checkpoint_with_metrics(
        joined_df.selectExpr(
            *STG_DELIVERIES.columns, f"{violated_rules_expr(rules)} AS broken"
        ),
        *(f"count_if(array_contains(broken, '{rule}')) AS {rule}" for rule in rules),
    )


def staging_constraint_check(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    strict: bool = False,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write valid and invalid deliveries to separate tables and return one row per violation.

    If ``strict``, any violation raises ``ConstraintViolation`` before a table is written.
    """
    checked_df, counts = check_deliveries(open_tables(spark, source), policy)
    if strict and any(counts.values()):
        raise ConstraintViolation(f"staged deliveries break rules: {counts}")
    violations_df = checked_df.selectExpr("*", "explode(broken) AS rule")
    with output_warehouse(spark, root).run("check deliveries") as run:
        run.report("deliveries_per_broken_rule", counts)
        _, invalid_table = run_concurrently(
            spark,
            partial(
                run.replace, VALID_DELIVERIES, checked_df.filter("size(broken) = 0")
            ),
            partial(run.replace, INVALID_DELIVERIES, violations_df),
        )
    return invalid_table.read().select("delivery_id", "rule", "order_id", "courier_id")


def stored_constraint_check(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per column constraint violation in the dimension, fact and ledger tables.

    Loads validate the rows they insert, so this check targets migrated or externally edited rows.
    ``severity`` is ``violation``, or ``warning`` for a row that its table allows but that causes
    ledger problems: an overlong name, a null timestamp, or date parts that don't match ``ts``.
    """
    tables = open_tables(spark, source)
    ts_parts = f"year(ts), month(ts), day(ts), {time_of_day('ts')}, CAST(ts AS date)"
    warning_rules: dict[Table, Rules] = {
        DM_COURIER: {"name_length": policy.long_name("courier_name")},
        DM_TIMESTAMPS: {
            **not_null("ts"),
            "parts_differ": f"ts IS NOT NULL AND (year, month, day, time, date) != ({ts_parts})",
        },
    }
    constraint_rules: dict[Table, Rules] = {
        DM_TIMESTAMPS: {
            "year_range": policy.bad_year("year"),
            "month_range": "month NOT BETWEEN 1 AND 12",
            "day_range": "day NOT BETWEEN 1 AND 31",
        },
        FCT_SALES: not_negative("count", "total_sum", "rate", "tip_sum"),
        DM_COURIER_LEDGER: {
            **not_negative(*LEDGER_MEASURES),
            "name_length": policy.long_name("courier_name"),
        },
    }

    def check_table(table: Table) -> DataFrame:
        rules = {**not_null("id", *table.required), **constraint_rules.get(table, {})}
        violations_df = find_violations(
            tables.read(table), {**rules, **warning_rules.get(table, {})}
        )
        severity_expr = f"IF(rule IN {(*rules,)}, 'violation', 'warning') AS severity"
        return violations_df.selectExpr(
            f"'{table.name}' AS table_name", "id AS row_id", "rule", severity_expr
        )

    return union_by_name(*map(check_table, KEYED_TABLES))


def business_key_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per duplicated business key, flagging duplicates with conflicting values.

    Raises ``ConstraintViolation`` if a surrogate key is null or duplicated.
    """
    tables = open_tables(spark, source)

    def find_duplicates(table: Table) -> DataFrame:
        df = tables.read(table)
        require_unique(df, ["id"], table.name)
        non_key_struct = (
            f"struct({', '.join(c for c in table.attributes if c not in table.key)})"
        )
        key_stats_df = summarize(
            df.dropna(subset=table.key),
            table.key,
            "min(id) AS first_id",
            "max(id) AS last_id",
            "count(*) AS row_count",
            f"min({non_key_struct}) != max({non_key_struct}) AS conflicting",
        )
        duplicates_df = key_stats_df.filter("row_count > 1").drop(*table.key)
        return duplicates_df.selectExpr(f"'{table.name}' AS table_name", "*")

    return union_by_name(
        *run_concurrently(
            spark, *(partial(find_duplicates, table) for table in KEYED_TABLES)
        )
    )


def foreign_key_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Return every stored foreign key that has no matching parent row."""
    tables = open_tables(spark, source)

    def find_orphans(child: Table, column: str, parent: Table) -> DataFrame:
        child_df = tables.read(child).selectExpr(
            "id AS row_id", f"{column} AS missing_id"
        )
        parent_df = tables.read(parent).selectExpr("id AS missing_id")
        orphans_df = lookup_join(child_df, parent_df, "missing_id", how="left_anti")
        return orphans_df.selectExpr(
            f"'{child.name}' AS table_name",
            f"'{column}' AS column_name",
            "row_id",
            "missing_id",
        )

    return union_by_name(*(find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS))


def ledger_amount_audit(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Validate the ledger's constraints and formulas and return one row per violation.

    The stored rating has two decimals and may have been rounded up, so at a tier's lower bound
    the lower tier's pay is also accepted. The reward is checked against the stored pay and tips
    with a one-cent tolerance, because it was computed before the pay was rounded to cents.
    """
    tariff = policy.tariff
    allowed_pay_sql = ", ".join(
        round_to_cents(tariff.pay(tariff.tier(rating, "1"), "orders_total_sum"))
        for rating in ("rate_avg", "rate_avg - 0.005")
    )
    reward_expr = round_to_cents(tariff.reward("courier_order_sum", "courier_tips_sum"))
    rules = {
        "negative": " OR ".join(not_negative(*LEDGER_MEASURES).values()),
        "name_length": policy.long_name("courier_name"),
        "period": f"{policy.bad_year('settlement_year')} OR settlement_month NOT BETWEEN 1 AND 12",
        "fee": f"order_processing_fee != {round_to_cents(tariff.fee('orders_total_sum'))}",
        "pay": f"courier_order_sum NOT IN ({allowed_pay_sql})",
        "reward": f"abs(courier_reward_sum - {reward_expr}) > 0.01",
    }
    ledger_df = open_tables(spark, source).read(DM_COURIER_LEDGER)
    return find_violations(ledger_df, rules).select("id", "rule", *COURIER_MONTH)
