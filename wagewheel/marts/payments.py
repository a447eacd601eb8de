"""Monthly payment runs: point-in-time transfers based only on the data loaded by each close.

The history is read once, regardless of the number of closes. Each delivery version, and each
derived order fact, is valid from one close until a later one, and only these changes are priced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from wagewheel.functions.numbers import round_to_cents
from wagewheel.functions.times import month_label, month_start
from wagewheel.operators.deliveries import (
    EARLIEST_DELIVERY,
    ORDER_MEASURES,
    RECENCY_COLUMNS,
)
from wagewheel.operators.grouping import sum_measures, summarize
from wagewheel.operators.joins import lookup_join
from wagewheel.operators.screening import REJECTION_COLUMN, flag_invalid_rows
from wagewheel.plans.dimensions import deduplicate_snapshot
from wagewheel.plans.facts import MEASURE_RULES
from wagewheel.plans.ledger import SIGNED_TOTALS, compute_monthly_payouts
from wagewheel.policy import DEFAULT_POLICY, Policy
from wagewheel.schema import (
    MONEY_TOTAL,
    MONTH_TOTALS,
    STG_COURIERS,
    STG_DELIVERIES,
    TEXT,
    Table,
)
from wagewheel.session import checkpoint
from wagewheel.sources.warehouse import open_tables, output_warehouse

AMOUNT_COLUMNS = (
    "month_reward",
    "correction",
    "earned_to_date",
    "transfer",
    "overpaid",
)
COURIER_PAYMENTS = Table(
    "cdm",
    "courier_payments",
    {
        "object_id": TEXT,
        "close_date": "date",
        **dict.fromkeys(AMOUNT_COLUMNS, MONEY_TOTAL),
    },
    key=("object_id", "close_date"),
    part=month_label("close_date"),
)
CLOSE_DATE_EXPR = f"add_months({month_start('loaded_at')}, 1)"


def build_order_history(staged: DataFrame) -> DataFrame:
    """Build the SCD Type 2 order history, with ``since`` and ``until`` close dates per version."""
    latest_version = f"max(struct({', '.join(RECENCY_COLUMNS)})) AS version"
    # In both windows, each partition has at most one row per close.
    delivery_window, order_window = (
        f"OVER (PARTITION BY {key} ORDER BY since)"
        for key in ("delivery_id", "order_id")
    )
    versions = checkpoint(
        summarize(
            staged, ["delivery_id", f"{CLOSE_DATE_EXPR} AS since"], latest_version
        )
        .selectExpr("*", f"max(version) {delivery_window} AS best")
        .filter("version = best")
        .selectExpr("*", "since AS known", f"lead(since) {delivery_window} AS replaced")
        .select("delivery_id", "version.*", "known", "replaced")
    )
    changes = versions.selectExpr(
        "order_id", "explode(array(known, replaced)) AS since"
    ).dropna()
    periods = changes.distinct().selectExpr("*", f"lead(since) {order_window} AS until")
    active_versions = lookup_join(versions, periods, "order_id", how="inner").filter(
        "known <= since AND coalesce(since < replaced, true)"
    )
    first_delivery = f"{EARLIEST_DELIVERY} AS first"
    return summarize(
        active_versions, ["order_id", "since", "until"], first_delivery, *ORDER_MEASURES
    ).selectExpr(
        "* EXCEPT (first)",
        "first.courier_id AS object_id",
        f"{month_start('first.order_ts')} AS month",
    )


def compute_payments(
    staged: DataFrame, couriers: DataFrame, policy: Policy
) -> DataFrame:
    """Compute the ``courier_payments`` rows for every month in which data was loaded."""
    close_dates = staged.selectExpr(f"collect_set({CLOSE_DATE_EXPR})").first()[0]

    def explode_close_dates(df: DataFrame, start_date_expr: str) -> DataFrame:
        close_date = explode(lit(close_dates).cast("array<date>")).alias("close_date")
        return df.select("*", close_date).filter(f"close_date >= {start_date_expr}")

    rules = {"year_range": policy.bad_year("year(month)"), **MEASURE_RULES}
    facts = flag_invalid_rows(build_order_history(staged), rules).filter(
        f"{REJECTION_COLUMN} IS NULL"
    )
    postings = facts.selectExpr("*", "stack(2, 1, since, -1, until) AS (sign, booked)")
    keys = ("object_id", "month")
    deltas = postings.filter("booked IS NOT NULL").selectExpr(
        *keys, "booked", *SIGNED_TOTALS
    )
    net_deltas = sum_measures(deltas, [*keys, "booked"], MONTH_TOTALS)
    deltas_by_close = explode_close_dates(
        net_deltas, "greatest(booked, add_months(month, 1))"
    )
    totals = sum_measures(deltas_by_close, [*keys, "close_date"], MONTH_TOTALS).filter(
        "orders_count > 0"
    )
    courier_names = deduplicate_snapshot(couriers, "object_id", "courier_name")
    payouts = compute_monthly_payouts(
        lookup_join(totals, courier_names, "object_id"), policy
    ).filter(f"{REJECTION_COLUMN} IS NULL")
    reward = round_to_cents("courier_reward_sum")
    earnings = checkpoint(
        summarize(
            payouts,
            COURIER_PAYMENTS.key,
            f"sum({reward}) AS earned_to_date",
            f"sum({reward}) FILTER (WHERE add_months(month, 1) = close_date) AS month_reward",
        )
    )
    date_spine = explode_close_dates(
        summarize(earnings, ["object_id"], "min(close_date) AS joined"), "joined"
    )
    courier_window = "OVER (PARTITION BY object_id ORDER BY close_date)"
    # Transfers are never reversed, so the total paid is the running maximum of earnings to date.
    return (
        date_spine.join(earnings, list(COURIER_PAYMENTS.key), "left")
        .fillna(0)
        .selectExpr("*", f"max(earned_to_date) {courier_window} AS paid")
        .selectExpr(
            "*",
            f"earned_to_date - month_reward - lag(earned_to_date, 1, 0) {courier_window} AS correction",
            f"paid - lag(paid, 1, 0) {courier_window} AS transfer",
            "paid - earned_to_date AS overpaid",
        )
    )


def courier_payment_runs(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Append courier transfers for each new monthly close; existing closes are immutable.

    ``earned_to_date`` sums the rewards of all completed months as of the close. ``correction`` is
    the adjustment to earlier months from late-arriving rows and revisions. ``transfer`` is never
    negative: any ``overpaid`` amount is deducted from later transfers.
    """
    tables = open_tables(spark, source)
    payments = compute_payments(
        tables.read(STG_DELIVERIES), tables.read(STG_COURIERS), policy
    )
    with output_warehouse(spark, root).run("close months") as run:
        is_closed = expr(COURIER_PAYMENTS.part).isin(run.parts(COURIER_PAYMENTS))
        run.append(COURIER_PAYMENTS, payments.filter(~is_closed))
        return run.read(COURIER_PAYMENTS)
