"""Reconciliation across warehouse layers: names, unknown couriers, order counts and amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewheel.functions.numbers import round_to_cents
from wagewheel.operators.deliveries import get_current_deliveries
from wagewheel.operators.grouping import sum_measures, union_by_name, summarize
from wagewheel.operators.joins import lookup_join
from wagewheel.plans.dimensions import deduplicate_snapshot
from wagewheel.plans.facts import join_fact_dimensions, get_monthly_facts
from wagewheel.plans.ledger import aggregate_facts
from wagewheel.policy import DEFAULT_POLICY, Policy
from wagewheel.schema import (
    COURIER_MONTH,
    DM_COURIER,
    DM_COURIER_LEDGER,
    DM_RESTAURANTS,
    MONEY_TOTAL,
    MONTH,
    STG_COURIERS,
    STG_DELIVERIES,
    STG_RESTAURANTS,
    Table,
)
from wagewheel.sources.warehouse import open_tables


def dimension_drift(spark: SparkSession, source: str) -> DataFrame:
    """Return couriers and restaurants that are ``new``, ``renamed`` or ``gone`` in staging."""
    tables = open_tables(spark, source)

    def detect_drift(entity: str, snapshot: Table, dimension: Table) -> DataFrame:
        key_col, name_col = dimension.attributes
        staged_df = deduplicate_snapshot(
            tables.read(snapshot), "source_id", "staged_name"
        )
        stored_df = summarize(
            tables.read(dimension),
            [f"{key_col} AS source_id"],
            f"min_by({name_col}, id) AS stored_name",
        )
        joined_df = staged_df.join(stored_df, "source_id", "full")
        return joined_df.filter("staged_name IS DISTINCT FROM stored_name").selectExpr(
            f"'{entity}' AS entity",
            "source_id",
            """CASE WHEN stored_name IS NULL THEN 'new' WHEN staged_name IS NULL THEN 'gone'
               ELSE 'renamed' END AS change""",
            "staged_name",
            "stored_name",
        )

    return union_by_name(
        detect_drift("courier", STG_COURIERS, DM_COURIER),
        detect_drift("restaurant", STG_RESTAURANTS, DM_RESTAURANTS),
    )


def unknown_courier_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Summarize, per courier, the deliveries that can't be settled as the courier is unknown."""
    tables = open_tables(spark, source)
    known_couriers_df = union_by_name(
        tables.read(STG_COURIERS).selectExpr("_id AS courier_id"),
        tables.read(DM_COURIER).selectExpr("object_id AS courier_id"),
    )
    current_df = get_current_deliveries(tables.read(STG_DELIVERIES))
    return summarize(
        lookup_join(
            current_df, known_couriers_df.distinct(), "courier_id", how="left_anti"
        ),
        ["courier_id"],
        "count(*) AS delivery_count",
        "count(DISTINCT order_id) AS order_count",
        "sum(sum) AS total_sum",
        "sum(tip_sum) AS tips_sum",
        "min(delivery_ts) AS first_delivery_ts",
        "max(delivery_ts) AS last_delivery_ts",
    )


def layer_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile monthly order counts and amounts across the staging, fact and ledger tables.

    Facts without a settlement month are reported under year 0, month 0.
    """
    tables = open_tables(spark, source)
    current_df = get_current_deliveries(
        tables.read(STG_DELIVERIES), "order_id", "order_ts", "sum"
    )
    staged_df = summarize(
        current_df, ["order_id"], "min(order_ts) AS ts", "sum(sum) AS sum"
    ).selectExpr(
        "year(ts) AS settlement_year",
        "month(ts) AS settlement_month",
        "1 AS staged_orders",
        "sum AS staged_sum",
    )
    is_undated = "settlement_year IS NULL OR settlement_month IS NULL"
    facts_df = join_fact_dimensions(tables).selectExpr(
        *(f"IF({is_undated}, 0, {column}) AS {column}" for column in MONTH),
        "count AS fact_orders",
        "total_sum AS fact_sum",
    )
    ledger_df = tables.read(DM_COURIER_LEDGER).selectExpr(
        *MONTH, "orders_count AS ledger_orders", "orders_total_sum AS ledger_sum"
    )
    measures = {
        f"{layer}_{measure}": data_type
        for layer in ("staged", "fact", "ledger")
        for measure, data_type in (("orders", "bigint"), ("sum", MONEY_TOTAL))
    }
    return sum_measures(
        union_by_name(staged_df, facts_df, ledger_df), MONTH, measures
    ).selectExpr(
        "*",
        """staged_orders = fact_orders AND fact_orders = ledger_orders
           AND staged_sum = fact_sum AND fact_sum = ledger_sum AS balanced""",
    )


def ledger_adjustments(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return courier under- and overpayments: rewards computed from facts minus published rewards.

    The adjustment is null for a published row without facts, since ledger rows are never deleted.
    It is also null for a month whose facts are all ``unrated``, as its reward can't be computed.
    """
    tables = open_tables(spark, source)
    tariff = policy.tariff
    reward_expr = tariff.reward(
        tariff.pay(tariff.tier(), "orders_total_sum"), "courier_tips_sum"
    )
    computed_df = aggregate_facts(get_monthly_facts(tables)).selectExpr(
        *COURIER_MONTH,
        "rated_count = 0 AS unrated",
        f"{round_to_cents(reward_expr)} AS computed_reward",
    )
    published_df = tables.read(DM_COURIER_LEDGER).selectExpr(
        *COURIER_MONTH, "courier_reward_sum AS published_reward"
    )
    joined_df = computed_df.join(published_df, list(COURIER_MONTH), "full")
    return joined_df.filter(
        "unrated OR computed_reward IS DISTINCT FROM published_reward"
    ).selectExpr(
        *COURIER_MONTH,
        """CASE WHEN unrated THEN 'unrated' WHEN published_reward IS NULL THEN 'unpublished'
           WHEN computed_reward IS NULL THEN 'no_facts' ELSE 'changed' END AS status""",
        "published_reward",
        "computed_reward",
        f"{round_to_cents('computed_reward - coalesce(published_reward, 0)')} AS adjustment",
    )
