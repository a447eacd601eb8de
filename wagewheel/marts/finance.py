"""Finance reports on the published ledger: totals, top payouts and pay statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wagewheel.functions.numbers import round_to_cents
from wagewheel.functions.times import month_number
from wagewheel.operators.grouping import summarize, top_per_group
from wagewheel.schema import COURIER_MONTH, DM_COURIER_LEDGER, MONTH
from wagewheel.sources.warehouse import open_tables, output_warehouse

AMOUNT_COLUMNS = (
    "orders_total_sum",
    "order_processing_fee",
    "courier_order_sum",
    "courier_tips_sum",
    "courier_reward_sum",
)
# Use RFC 4180 quoting and preserve whitespace so that any name round-trips unchanged.
STATEMENT_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "mode": "FAILFAST",
}


def settlement_totals(spark: SparkSession, source: str) -> DataFrame:
    """Roll up ledger totals at the ``month``, ``year`` and ``all`` levels; rolled-up keys are 0."""
    ledger = open_tables(spark, source).read(DM_COURIER_LEDGER)
    commission = (
        "sum(courier_order_sum) + sum(courier_tips_sum) - sum(courier_reward_sum)"
    )
    measures = (
        "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS level",
        "count(DISTINCT courier_id) AS courier_count",
        *(f"sum({name}) AS {name}" for name in ("orders_count", *AMOUNT_COLUMNS)),
        f"{round_to_cents(commission)} AS tip_commission",
    )
    totals = ledger.rollup(*MONTH).agg(*map(expr, measures))
    return totals.fillna(0, list(MONTH)).selectExpr("level", "* EXCEPT (level)")


def top_couriers_by_month(
    spark: SparkSession, source: str, places: int = 10
) -> DataFrame:
    """Return each month's top ``places`` couriers by reward, with their share of the total payout.

    Ties are broken by the lower courier ID.
    """
    ledger = open_tables(spark, source).read(DM_COURIER_LEDGER)
    totals = summarize(ledger, MONTH, "sum(courier_reward_sum) AS payout")
    rewards = ledger.selectExpr(
        "id", *COURIER_MONTH, "courier_name", "courier_reward_sum"
    )
    order_by = "courier_reward_sum DESC, courier_id, id"
    top_couriers = top_per_group(rewards, list(MONTH), order_by, places, "place")
    return top_couriers.join(totals, list(MONTH)).selectExpr(
        *(*MONTH, "place", "courier_id", "courier_name", "courier_reward_sum"),
        "try_divide(CAST(courier_reward_sum AS double), CAST(payout AS double)) AS payout_share",
    )


def build_statements(ledger: DataFrame) -> DataFrame:
    """Return ledger rows with the previous calendar month's reward and the year-to-date reward.

    Window partitions stay small: each holds one courier, with one row per month.
    """
    with_period = ledger.selectExpr("*", f"{month_number(*MONTH)} AS period")
    previous_month_window = "PARTITION BY courier_id ORDER BY period RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    ytd_window = "PARTITION BY courier_id, settlement_year ORDER BY settlement_month"
    previous_reward = f"IF(period IS NULL, NULL, max(courier_reward_sum) OVER ({previous_month_window}))"
    return with_period.selectExpr(
        *(*COURIER_MONTH, "courier_name", "orders_count"),
        *("courier_order_sum", "courier_tips_sum", "courier_reward_sum"),
        f"{previous_reward} AS previous_reward_sum",
        f"{round_to_cents(f'sum(courier_reward_sum) OVER ({ytd_window})')} AS reward_year_to_date",
    )


def courier_statements(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Export monthly pay statements as CSV partitioned by year and month, and read them back."""
    statements = build_statements(open_tables(spark, source).read(DM_COURIER_LEDGER))
    writer = (
        statements.hint("rebalance", *MONTH)
        .write.format("csv")
        .options(**STATEMENT_CSV_OPTIONS)
    )
    with output_warehouse(spark, root).run("export statements") as run:
        output_path = run.export("courier_statements", writer.partitionBy(*MONTH))
    # CSV reads empty strings back as null. Names are never null, so restore the empty strings.
    exported = spark.read.options(**STATEMENT_CSV_OPTIONS).csv(
        output_path, statements.schema
    )
    return exported.fillna({"courier_name": ""}).select(*statements.columns)
