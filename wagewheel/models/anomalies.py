"""Detect possible tariff abuse by couriers, for manual review before payout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from wagewheel.functions.numbers import round_to_cents, double_literal
from wagewheel.operators.deliveries import (
    DURATION_MINUTES,
    get_current_deliveries,
    is_plausible_duration,
)
from wagewheel.operators.grouping import summarize
from wagewheel.operators.joins import lookup_join
from wagewheel.operators.ordering import number_rows
from wagewheel.plans.dimensions import deduplicate_snapshot
from wagewheel.schema import COURIER_MONTH, STG_COURIERS, STG_DELIVERIES
from wagewheel.session import checkpoint_with_metrics
from wagewheel.sources.warehouse import open_tables

# Values or durations below this fraction of their geometric mean count as cheap or instant.
LOW_OUTLIER_RATIO = 0.25
# Tips above this fraction of the order value count as inflated.
HIGH_TIP_RATIO = 0.3
# A signal only scores when its rate exceeds this multiple of the rate across all couriers.
ALLOWANCE = 2

DELIVERY_SIGNALS = ("cheap_five_stars", "instant_five_stars", "inflated_tips")
SIGNALS = (*DELIVERY_SIGNALS, "same_address_five_stars")


def count_anomaly_signals(current_deliveries: DataFrame) -> DataFrame:
    """Count deliveries and occurrences of each anomaly signal per courier and order month.

    Self-placed orders tend to be cheap, delivered instantly, sent to one address and rated five
    stars. ``same_address_five_stars`` counts repeat five-star ratings at the address with the most.
    """
    deliveries, geo_means = checkpoint_with_metrics(
        current_deliveries.selectExpr(
            *("courier_id", "address", "sum", "tip_sum"),
            "year(order_ts) AS settlement_year",
            "month(order_ts) AS settlement_month",
            "rate >= 5 AS five_stars",
            f"{DURATION_MINUTES} AS minutes",
            f"{is_plausible_duration()} AS plausible",
        ),
        "coalesce(round(exp(avg(ln(sum))), 2), 0) AS goods",
        "coalesce(round(exp(avg(IF(plausible, ln(minutes), NULL))), 2), 0) AS minutes",
    )
    min_sum, min_minutes = (
        double_literal(LOW_OUTLIER_RATIO * geo_means[x]) for x in ("goods", "minutes")
    )
    is_inflated_tip = f"tip_sum > {HIGH_TIP_RATIO} * abs(sum)"
    address_counts = summarize(
        deliveries,
        [*COURIER_MONTH, "address"],
        "count(*) AS delivery_count",
        "count_if(five_stars) AS five_stars",
        f"count_if(five_stars AND sum < {min_sum}) AS cheap_five_stars",
        f"count_if(five_stars AND minutes < {min_minutes}) AS instant_five_stars",
        f"count_if({is_inflated_tip}) AS inflated_tips",
        f"sum(IF({is_inflated_tip}, tip_sum, 0)) AS inflated_tips_sum",
    )
    return summarize(
        address_counts,
        COURIER_MONTH,
        *(f"sum({name}) AS {name}" for name in ("delivery_count", *DELIVERY_SIGNALS)),
        "greatest(max(five_stars) - 1, 0) AS same_address_five_stars",
        f"{round_to_cents('sum(inflated_tips_sum)')} AS inflated_tips_sum",
    )


def payout_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Rank all courier-months by signals of self-placed five-star orders and inflated tips.

    Each signal is scored by the Poisson log-likelihood ratio of its count against a threshold
    proportional to the month's delivery count. This avoids flagging busy accounts for their volume
    or small ones for a single outlier. ``main_sign`` is the highest-scoring signal, and ``place``
    1 is the most anomalous courier-month.
    """
    tables = open_tables(spark, source)
    monthly_counts, base_rates = checkpoint_with_metrics(
        count_anomaly_signals(get_current_deliveries(tables.read(STG_DELIVERIES))),
        *(
            f"coalesce((sum({signal}) + 1) / sum(delivery_count), 1) AS {signal}"
            for signal in SIGNALS
        ),
    )

    def score_expr(signal: str) -> str:
        limit = f"(delivery_count * {double_literal(ALLOWANCE * base_rates[signal])})"
        return f"IF({signal} > {limit}, {signal} * ln({signal} / {limit}) - {signal} + {limit}, 0)"

    scores = ", ".join(
        f"struct({score_expr(signal)} AS weight, '{signal}' AS sign)"
        for signal in SIGNALS
    )
    courier_names = deduplicate_snapshot(
        tables.read(STG_COURIERS), "courier_id", "courier_name"
    )
    scored = (
        lookup_join(monthly_counts, courier_names, "courier_id")
        .selectExpr(
            "*", f"round({' + '.join(map(score_expr, SIGNALS))}, 6) AS anomaly_score"
        )
        .selectExpr(
            "*", f"IF(anomaly_score > 0, greatest({scores}).sign, NULL) AS main_sign"
        )
    )
    ranked = number_rows(scored, [desc("anomaly_score"), *COURIER_MONTH], "place")
    leading_cols = (
        "place",
        *COURIER_MONTH,
        "courier_name",
        "anomaly_score",
        "main_sign",
    )
    return ranked.selectExpr(*leading_cols, f"* EXCEPT ({', '.join(leading_cols)})")
