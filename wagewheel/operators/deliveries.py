"""Derive current deliveries and their orders from the append-only delivery history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from wagewheel.functions.numbers import mean_to_integer
from wagewheel.functions.times import micros, micros_between
from wagewheel.operators.grouping import max_row_per_key, union_by_name, summarize
from wagewheel.operators.joins import is_broadcastable, split_possible_duplicates
from wagewheel.schema import DELIVERY_FIELDS
from wagewheel.session import checkpoint

# Deduplication order: a delivery's current record is its highest staged row by these columns.
RECENCY_COLUMNS = (
    "delivery_ts",
    "loaded_at",
    "order_id",
    "order_ts",
    "courier_id",
    "address",
    "rate",
    "sum",
    "tip_sum",
)

# Order-level measures, aggregated over the order's current deliveries.
ORDER_MEASURES = (
    "sum(sum) AS total_sum",
    f"{mean_to_integer('sum(rate)', 'count(rate)')} AS rate",
    "sum(tip_sum) AS tip_sum",
)
EARLIEST_DELIVERY = "min(struct(order_ts, delivery_id, courier_id))"

DURATION_MICROS = micros_between("order_ts", "delivery_ts")
DURATION_MINUTES = f"({DURATION_MICROS} / 6e7)"
MAX_PLAUSIBLE_DURATION = timedelta(hours=4)
VALID_RATING_EXPR = "IF(rate BETWEEN 1 AND 5, rate, NULL)"


def is_plausible_duration(max_duration: timedelta = MAX_PLAUSIBLE_DURATION) -> str:
    """Return a SQL predicate for a positive delivery duration of at most ``max_duration``."""
    return f"{DURATION_MICROS} BETWEEN 1 AND {micros(max_duration)}"


def get_current_deliveries(
    staged: DataFrame, *columns: str, few: bool = False
) -> DataFrame:
    """Return ``delivery_id`` and ``columns`` (default: all) of each delivery's latest record.

    Ordering columns after the last requested one can't affect the result and are pruned. Rows
    with a unique id bypass the shuffle. Set ``few`` when the input is too small for the
    duplicate detection pass to be worthwhile.
    """
    columns = columns or RECENCY_COLUMNS
    order_by = RECENCY_COLUMNS[: 1 + max(map(RECENCY_COLUMNS.index, columns))]

    def deduplicate(df: DataFrame) -> DataFrame:
        return max_row_per_key(df, "delivery_id", order_by).selectExpr(
            "delivery_id", *columns
        )

    if few or is_broadcastable(staged):
        return deduplicate(staged)
    unique, candidates = split_possible_duplicates(staged, "delivery_id")
    return union_by_name(
        unique.selectExpr("delivery_id", *columns), checkpoint(deduplicate(candidates))
    )


def attribute_orders(deliveries: DataFrame, *aggregates: str) -> DataFrame:
    """Return one row per order, with its earliest delivery's ``courier_id`` and ``order_ts``."""
    orders = summarize(
        deliveries, ["order_id"], f"{EARLIEST_DELIVERY} AS _first", *aggregates
    )
    return orders.selectExpr(
        "* EXCEPT (_first)", "_first.courier_id", "_first.order_ts"
    )


def find_unstaged_records(records: DataFrame, staged: DataFrame) -> DataFrame:
    """Return distinct records not yet staged, with their earliest run as ``first_run_ts``.

    A single aggregation over the union drops duplicates and staged rows using null-safe equality.
    """
    combined = union_by_name(
        records.selectExpr(*DELIVERY_FIELDS, "run_ts", "false AS staged"),
        staged.selectExpr(*DELIVERY_FIELDS, "true AS staged"),
    )
    versions = summarize(
        combined,
        DELIVERY_FIELDS,
        "min(run_ts) AS first_run_ts",
        "bool_or(staged) AS staged",
    )
    return versions.filter("NOT staged").drop("staged")
