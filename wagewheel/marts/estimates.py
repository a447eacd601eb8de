"""Metrics from bounded-size sketches, for when exact aggregation would shuffle too much data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from wagewheel.functions.times import month_label, month_start
from wagewheel.operators.deliveries import DURATION_MICROS, get_current_deliveries
from wagewheel.operators.grouping import summarize
from wagewheel.operators.joins import lookup_join
from wagewheel.schema import DM_DELIVERY, STG_DELIVERIES, TEXT, Table
from wagewheel.session import checkpoint_with_metrics, save
from wagewheel.sources.warehouse import open_tables, output_warehouse

DISTINCT_COUNT_COLUMNS = {
    "order": "order_id",
    "courier": "courier_id",
    "address": "address",
}
MONTHLY_SKETCHES = Table(
    "cdm",
    "monthly_sketches",
    {
        "period": TEXT,
        "row_count": "bigint",
        **{f"{name}_sketch": "binary" for name in DISTINCT_COUNT_COLUMNS},
    },
    key=("period",),
)
# 2 ** 14 HyperLogLog registers: 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
BUCKETS_PER_FREQUENT_VALUE = 32


def monthly_sketches(staged: DataFrame) -> DataFrame:
    """Return the row count and HLL sketches of orders, couriers and addresses per order month."""
    # Hash the values first because HLL sketches ignore empty strings.
    sketch_exprs = (
        f"hll_sketch_agg(xxhash64({column}), {SKETCH_BITS}) AS {name}_sketch"
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    )
    period = f"{month_label('order_ts')} AS period"
    return summarize(staged, [period], "count(*) AS row_count", *sketch_exprs)


def estimate_distincts(sketches: DataFrame, *periods: str) -> DataFrame:
    """Estimate distinct counts by merging monthly sketches into ``periods``.

    Each of ``periods`` is a SQL expression over the ``period`` column.
    """
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union_agg({name}_sketch)) AS {name}_estimate"
        for name in DISTINCT_COUNT_COLUMNS
    )
    exploded = sketches.selectExpr("*", f"explode(array({', '.join(periods)})) AS span")
    return summarize(
        exploded, ["span AS period"], "sum(row_count) AS row_count", *estimate_exprs
    )


def approx_monthly_distincts(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct orders, couriers and addresses.

    Returns one row per month and an ``all`` row that deduplicates values across months.
    """
    sketches = monthly_sketches(open_tables(spark, source).read(STG_DELIVERIES))
    with output_warehouse(spark, root).run("sketch months") as run:
        return estimate_distincts(
            run.replace(MONTHLY_SKETCHES, sketches).read(), "period", "'all'"
        )


def approx_delivery_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery times per order month and hour."""
    staged = open_tables(spark, source).read(STG_DELIVERIES)
    deliveries = get_current_deliveries(staged, "delivery_ts", "order_ts")
    seconds = f"{DURATION_MICROS} / 1e6"
    quantiles = (
        f"percentile_approx({seconds}, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return summarize(
        deliveries.filter("delivery_ts >= order_ts"),
        [f"{month_start('order_ts')} AS order_month", "hour(order_ts) AS order_hour"],
        "count(*) AS delivery_count",
        f"{quantiles} AS seconds",
    ).selectExpr(
        "* EXCEPT (seconds)",
        *(
            "seconds[0] AS p50_seconds",
            "seconds[1] AS p90_seconds",
            "seconds[2] AS p99_seconds",
        ),
    )


def approx_frequent_addresses(
    spark: SparkSession, source: str, share: float = 0.001
) -> DataFrame:
    """Return the addresses that receive at least ``share`` of all deliveries, with their counts.

    The first pass counts rows per hash bucket. A heavy hitter can only be in a frequent bucket,
    of which there are at most ``1 / share``, so the second pass counts only the addresses in
    those buckets. The long tail is never shuffled, and the counts are exact.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    bucket = f"pmod(xxhash64(address), {math.ceil(BUCKETS_PER_FREQUENT_VALUE / share)}) AS bucket"
    addresses = (
        open_tables(spark, source).read(DM_DELIVERY).selectExpr("address", bucket)
    )
    bucket_counts, metrics = checkpoint_with_metrics(
        summarize(addresses, ["bucket"], "count(*) AS row_estimate"),
        "coalesce(sum(row_estimate), 0) AS total_rows",
        keep=save,
    )
    is_frequent = f"row_estimate >= {share!r}BD * {metrics['total_rows']}"
    candidates = lookup_join(
        addresses, bucket_counts.filter(is_frequent), "bucket", how="left_semi"
    )
    heavy_hitters = summarize(
        candidates, ["address"], "count(*) AS row_estimate"
    ).filter(is_frequent)
    return heavy_hitters.selectExpr("*", f"{metrics['total_rows']}L AS total_rows")
