"""Courier metrics from delivery data: ratings, shared orders, delivery times and peak load."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wagewheel.functions.numbers import round_to_cents, mean_to_integer
from wagewheel.functions.times import month_start, time_bucket_index
from wagewheel.operators.components import connected_components
from wagewheel.operators.deliveries import (
    DURATION_MICROS,
    EARLIEST_DELIVERY,
    MAX_PLAUSIBLE_DURATION,
    attribute_orders,
    get_current_deliveries,
    is_plausible_duration,
)
from wagewheel.operators.grouping import summarize
from wagewheel.operators.joins import lookup_join
from wagewheel.operators.ordering import exact_quantiles
from wagewheel.policy import DEFAULT_POLICY, Policy
from wagewheel.schema import STG_DELIVERIES
from wagewheel.session import checkpoint
from wagewheel.sources.warehouse import open_tables

SWEEP_BLOCK = timedelta(minutes=15)


def rating_rounding_effect(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare the ledger's mean of rounded order ratings with the raw mean, and their tiers."""
    staged = open_tables(spark, source).read(STG_DELIVERIES)
    deliveries = get_current_deliveries(
        staged, "order_id", "order_ts", "courier_id", "rate"
    )
    orders = attribute_orders(
        deliveries, "sum(rate) AS stars", "count(rate) AS ratings"
    )
    monthly_ratings = summarize(
        orders.filter("ratings > 0"),
        [
            "courier_id",
            "year(order_ts) AS settlement_year",
            "month(order_ts) AS settlement_month",
        ],
        "count(*) AS rated_orders",
        f"sum({mean_to_integer('stars', 'ratings')}) AS order_stars",
        "sum(stars) AS stars",
        "sum(ratings) AS ratings",
    )
    return monthly_ratings.selectExpr(
        "* EXCEPT (order_stars, stars, ratings)",
        "order_stars / rated_orders AS two_step_avg",
        "stars / ratings AS plain_avg",
        f"{policy.tariff.tier('order_stars', 'rated_orders')} AS two_step_tier",
        f"{policy.tariff.tier('stars', 'ratings')} AS plain_tier",
    ).selectExpr("*", "two_step_tier != plain_tier AS tier_differs")


def shared_order_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Return per-courier delivery totals and tip attribution for orders with multiple couriers."""
    deliveries = get_current_deliveries(open_tables(spark, source).read(STG_DELIVERIES))
    courier_totals = checkpoint(
        summarize(
            deliveries,
            ["order_id", "courier_id"],
            "count(*) AS delivery_count",
            "sum(sum) AS delivered_sum",
            "sum(tip_sum) AS earned_tips",
            f"{EARLIEST_DELIVERY} AS earliest",
        )
    )
    shared_orders = summarize(
        courier_totals,
        ["order_id"],
        "count(*) AS couriers",
        "min(earliest).courier_id AS credited_courier_id",
        "sum(earned_tips) AS order_tips",
    ).filter("couriers > 1")
    credited_tips = "IF(courier_id = credited_courier_id, order_tips, 0)"
    return lookup_join(
        courier_totals.drop("earliest"), shared_orders, "order_id", how="inner"
    ).selectExpr(
        *("order_id", "courier_id", "credited_courier_id"),
        *("delivery_count", "delivered_sum", "earned_tips"),
        f"{round_to_cents(f'{credited_tips} - earned_tips')} AS tips_difference",
    )


def courier_delivery_times(
    spark: SparkSession, source: str, longest: timedelta = MAX_PLAUSIBLE_DURATION
) -> DataFrame:
    """Return the mean rating and the mean, median and p90 delivery time per courier and month.

    Percentiles are exact. Durations that are non-positive or exceed ``longest`` are excluded.
    """
    staged = open_tables(spark, source).read(STG_DELIVERIES)
    keys = ["courier_id", "order_month"]
    durations = checkpoint(
        get_current_deliveries(
            staged, "delivery_ts", "order_ts", "courier_id", "rate"
        ).selectExpr(
            "courier_id",
            f"{month_start('order_ts')} AS order_month",
            "rate",
            f"IF({is_plausible_duration(longest)}, {DURATION_MICROS}, NULL) AS micros",
        )
    )
    means = summarize(
        durations,
        keys,
        "count(*) AS delivery_count",
        "avg(rate) AS mean_rate",
        "count(micros) AS timed_count",
        "avg(micros) / 1e6 AS mean_seconds",
    )
    quantiles = exact_quantiles(durations, keys, "micros", {"median": 0.5, "p90": 0.9})
    return means.join(quantiles, keys, "left").selectExpr(
        *means.columns, "median / 1e6 AS median_seconds", "p90 / 1e6 AS p90_seconds"
    )


def courier_peak_load(
    spark: SparkSession, source: str, longest: timedelta = MAX_PLAUSIBLE_DURATION
) -> DataFrame:
    """Return each courier account's peak concurrent deliveries and when it was first reached.

    A high peak indicates a shared account. The sweep line over start and end events runs within
    short time blocks first, then across blocks, to avoid one large sort for a fleet account.
    """
    staged = open_tables(spark, source).read(STG_DELIVERIES)
    deliveries = get_current_deliveries(staged, "delivery_ts", "order_ts", "courier_id")
    events = deliveries.filter(is_plausible_duration(longest)).selectExpr(
        "courier_id", "stack(2, order_ts, 1, delivery_ts, -1) AS (ts, change)"
    )
    net_changes = summarize(
        events,
        ["courier_id", "ts"],
        "sum(change) AS change",
        "count_if(change > 0) AS opened",
    ).selectExpr("*", f"{time_bucket_index('ts', SWEEP_BLOCK)} AS block")
    block_running_sum = (
        "sum(change) OVER (PARTITION BY courier_id, block ORDER BY ts) AS level"
    )
    blocks = summarize(
        net_changes.selectExpr("*", block_running_sum),
        ["courier_id", "block"],
        "sum(change) AS change",
        "sum(opened) AS opened",
        "max(level) AS level",
        "min(struct(-level, ts)).ts AS ts",
    )
    block_offset = "sum(change) OVER (PARTITION BY courier_id ORDER BY block) - change"
    return summarize(
        blocks.selectExpr(
            "courier_id", "opened", "ts", f"level + {block_offset} AS level"
        ),
        ["courier_id"],
        "sum(opened) AS delivery_count",
        "max(level) AS peak_open",
        "min(struct(-level, ts)).ts AS peak_ts",
    )


def courier_handover_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group couriers connected by shared or reassigned orders, whose pay is restated together.

    Each courier on an order gets one edge to the order's lowest courier ID, avoiding pairwise
    edges. Each connected component is identified by its lowest courier ID.
    """
    staged = open_tables(spark, source).read(STG_DELIVERIES)
    orders = summarize(staged, ["order_id"], "min(courier_id) AS node")
    order_couriers = staged.selectExpr("order_id", "courier_id AS other").distinct()
    edges = checkpoint(
        summarize(
            lookup_join(order_couriers, orders, "order_id"),
            ["node", "other"],
            "count(*) AS orders",
        )
    )
    # Count each order once, on the self-loop of its lowest courier ID.
    couriers = summarize(
        edges.selectExpr("other AS node", "IF(node = other, orders, 0) AS orders"),
        ["node"],
        "sum(orders) AS orders",
    )
    labelled = checkpoint(
        couriers.join(connected_components(edges), "node", "left").selectExpr(
            "node AS courier_id",
            "orders",
            "struct(component, IF(component IS NULL, node, NULL) AS alone) AS label",
        )
    )
    groups = summarize(
        labelled,
        ["label"],
        "min(courier_id) AS group_id",
        "count(*) AS group_size",
        "sum(orders) AS group_orders",
    )
    return lookup_join(labelled, groups, "label").drop("label", "orders")
