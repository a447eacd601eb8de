"""Order-level and daily views of the sales facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewheel.functions.numbers import round_to_cents, mean_to_two_decimals
from wagewheel.operators.grouping import summarize, top_per_group
from wagewheel.operators.joins import lookup_join
from wagewheel.plans.facts import (
    get_daily_facts,
    join_fact_dimensions,
    get_monthly_facts,
)
from wagewheel.plans.ledger import aggregate_facts
from wagewheel.policy import DEFAULT_POLICY, Policy
from wagewheel.schema import DM_COURIER, MONEY, MONEY_TOTAL, MONTH, Table
from wagewheel.session import checkpoint
from wagewheel.sources.warehouse import open_tables, output_warehouse

DAILY_SALES = Table(
    "cdm",
    "daily_sales",
    {
        "order_date": "date",
        "orders_count": "bigint",
        "courier_count": "bigint",
        "orders_total_sum": MONEY_TOTAL,
        "order_processing_fee": MONEY_TOTAL,
        "tips_sum": MONEY_TOTAL,
        "rate_avg": MONEY,
        "week_total_sum": MONEY_TOTAL,
        "week_courier_count": "bigint",
    },
    key=("order_date",),
)


def order_facts_wide(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Export the snowflake schema denormalized to one row per fact, partitioned by year and month.

    Facts with unmatched foreign keys are retained with nulls, so totals match the fact table.
    """
    tables = open_tables(spark, source)
    couriers = tables.read(DM_COURIER).withColumnRenamed("id", "courier_id")
    wide_facts = lookup_join(
        join_fact_dimensions(tables), couriers, "courier_id"
    ).selectExpr(
        *(
            "fact_id",
            "source_order_id AS order_id",
            "courier_id",
            "object_id",
            "courier_name",
        ),
        *("order_ts", "settlement_year AS year", "settlement_month AS month", "day"),
        *("count", "total_sum", "rate", "tip_sum"),
    )
    writer = wide_facts.hint("rebalance", "year", "month").write.format("parquet")
    with output_warehouse(spark, root).run("flatten facts") as run:
        output_path = run.export(
            "order_facts_wide", writer.partitionBy("year", "month")
        )
    return (
        spark.read.schema(wide_facts.schema)
        .parquet(output_path)
        .select(*wide_facts.columns)
    )


def daily_sales_mart(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write and return daily order, courier, revenue and rating metrics with rolling 7-day totals.

    Each courier's daily totals are exploded across seven dates, which gives exact weekly distinct
    courier counts without collecting the IDs in a single partition.
    """
    daily_totals = aggregate_facts(
        get_daily_facts(open_tables(spark, source)), ["courier_id", "order_date AS day"]
    )
    exploded = daily_totals.selectExpr(
        "*", "explode(sequence(day, day + 6)) AS order_date"
    )

    def daily_sum_expr(measure: str) -> str:
        return f"sum(IF(day = order_date, {measure}, NULL))"

    order_total = round_to_cents(daily_sum_expr("orders_total_sum"))
    mart = summarize(
        exploded,
        ["order_date"],
        f"{daily_sum_expr('orders_count')} AS orders_count",
        f"{daily_sum_expr('1')} AS courier_count",
        f"{order_total} AS orders_total_sum",
        f"{policy.tariff.fee(order_total)} AS order_processing_fee",
        f"{daily_sum_expr('courier_tips_sum')} AS tips_sum",
        f"{mean_to_two_decimals(daily_sum_expr('rate_sum'), daily_sum_expr('rated_count'))} AS rate_avg",
        "sum(orders_total_sum) AS week_total_sum",
        "count(DISTINCT courier_id) AS week_courier_count",
    )
    with output_warehouse(spark, root).run("daily sales") as run:
        return run.replace(DAILY_SALES, mart.filter("courier_count > 0")).read()


def payout_audit_sample(
    spark: SparkSession, source: str, draws: int = 20, seed: int = 0
) -> DataFrame:
    """Return a random sample of facts, stratified by month and rating, for manual audit.

    Facts are ranked by a seeded hash of their ID, so the same seed gives the same sample
    regardless of partitioning or row order.
    """
    facts = get_monthly_facts(open_tables(spark, source)).selectExpr(
        f"struct({', '.join(MONTH)}, rate) AS stratum",
        *("fact_id", "courier_id", "total_sum", "tip_sum"),
    )
    facts = checkpoint(facts)
    stratum_sizes = summarize(facts, ["stratum"], "count(*) AS stratum_size")
    order_by = f"xxhash64({seed}L, fact_id), fact_id"
    sample = top_per_group(facts, ["stratum"], order_by, draws, "draw_no").join(
        stratum_sizes, "stratum"
    )
    return sample.select("stratum.*", "draw_no", "stratum_size", *facts.columns[1:])
