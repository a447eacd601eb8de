"""Insert-only loads of the snowflake schema's dimensions.

Each load deduplicates staging by business key before comparing it with the target, and resolves
duplicate keys in the target to their lowest id. Duplicates therefore cause no join fan-out, and
reruns are idempotent. Existing rows are never updated: a renamed courier keeps the original name.

A ``strict`` job raises ``ConstraintViolation``, and publishes nothing, if a row for its own table
violates a rule. Setting ``few`` optimizes a load for a small increment to a large dimension.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wagewheel.functions.times import time_of_day
from wagewheel.operators.deliveries import attribute_orders, get_current_deliveries
from wagewheel.operators.grouping import union_by_name, summarize
from wagewheel.operators.joins import (
    KeyBloomFilter,
    anti_join,
    is_broadcastable,
    lookup_join,
    prefilter_by_keys,
    split_possible_duplicates,
)
from wagewheel.operators.screening import Rules, not_null, flag_invalid_rows
from wagewheel.policy import DEFAULT_POLICY, Policy
from wagewheel.schema import (
    DM_COURIER,
    DM_DELIVERY,
    DM_ORDERS,
    DM_RESTAURANTS,
    DM_TIMESTAMPS,
    STG_COURIERS,
    STG_DELIVERIES,
    STG_RESTAURANTS,
    Table,
)
from wagewheel.session import run_concurrently
from wagewheel.sources.warehouse import LoadResult, Run, Tables, output_warehouse


def insert(
    run: Run, table: Table, rows: DataFrame, rules: Rules | None = None
) -> LoadResult:
    """Assign ids to and append rows that pass ``rules`` and null checks; quarantine the rest."""
    flagged = flag_invalid_rows(rows, {**(rules or {}), **not_null(*table.required)})
    return run.append(table, run.numbered(table, flagged))


def deduplicate_snapshot(
    snapshot: DataFrame, id_column: str, name_column: str
) -> DataFrame:
    """Deduplicate a staged snapshot by ``_id``, keeping the name that sorts first."""
    return summarize(snapshot, [f"_id AS {id_column}"], f"min(name) AS {name_column}")


def get_canonical_ids(rows: DataFrame, key: str, id_column: str) -> DataFrame:
    """Map each business key in a dimension's rows to its lowest surrogate key."""
    return summarize(rows, [key], f"min(id) AS {id_column}")


def load_couriers(run: Run) -> LoadResult:
    return _load_listing(run, STG_COURIERS, DM_COURIER)


def load_restaurants(run: Run) -> LoadResult:
    return _load_listing(run, STG_RESTAURANTS, DM_RESTAURANTS)


def load_timestamps(
    run: Run, staged: DataFrame, policy: Policy, months: Collection[str] | None = None
) -> LoadResult:
    """Insert the new order timestamps in ``staged``. Delivery timestamps are not loaded.

    For a small increment, pass the ``months`` of these timestamps to scan only those partitions.
    """
    times = staged.selectExpr("order_ts AS ts").distinct()
    existing = run.read(DM_TIMESTAMPS, months)
    rows = anti_join(times, existing, "ts", few=months is not None).selectExpr(
        "ts",
        "year(ts) AS year",
        "month(ts) AS month",
        "day(ts) AS day",
        f"{time_of_day('ts')} AS time",
        "CAST(ts AS date) AS date",
    )
    rules = {**not_null("ts"), "year_range": policy.bad_year("year")}
    return insert(run, DM_TIMESTAMPS, rows, rules)


def get_timestamp_ids(tables: Tables) -> DataFrame:
    """Map each order timestamp ``ts`` to its ``timestamp_id``. Load the time dimension first."""
    existing = tables.read(DM_TIMESTAMPS)
    if is_broadcastable(existing):
        return get_canonical_ids(existing, "ts", "timestamp_id")
    unique, possible_duplicates = split_possible_duplicates(existing, "ts")
    deduplicated = get_canonical_ids(possible_duplicates, "ts", "timestamp_id")
    return union_by_name(unique.selectExpr("ts", "id AS timestamp_id"), deduplicated)


def load_deliveries(
    run: Run, current: DataFrame, times: DataFrame, policy: Policy, few: bool = False
) -> LoadResult:
    """Insert new deliveries with their address, looking up the order timestamp in ``times``."""
    deliveries = current.selectExpr("delivery_id", "address", "order_ts AS ts")
    existing = run.read(DM_DELIVERY)
    if few or not run.folders(DM_DELIVERY) or is_broadcastable(existing):
        new_rows = anti_join(deliveries, existing, "delivery_id", few)
    else:
        # Addresses are large, so use a Bloom filter to avoid shuffling rows that are definitely new.
        definitely_new, maybe_existing = KeyBloomFilter(existing, "delivery_id").split(
            deliveries
        )
        new_rows = union_by_name(
            definitely_new, anti_join(maybe_existing, existing, "delivery_id")
        )
    rows = lookup_join(new_rows, times, "ts")
    return insert(run, DM_DELIVERY, rows, _time_rules(policy))


def load_orders(
    run: Run, current: DataFrame, times: DataFrame, policy: Policy, few: bool = False
) -> LoadResult:
    """Insert new orders, taking the courier and order timestamp from their earliest delivery.

    The courier and time dimensions must be loaded first. An order with no matching courier is
    quarantined, not dropped, and is retried on every later load.
    """
    orders = attribute_orders(current).selectExpr(
        "order_id", "courier_id AS object_id", "order_ts AS ts"
    )
    existing = run.read(DM_ORDERS)
    couriers = run.read(DM_COURIER)
    if few:
        existing = prefilter_by_keys(existing, current, "order_id")
        couriers = prefilter_by_keys(
            couriers, current.selectExpr("courier_id AS object_id"), "object_id"
        )
    rows = anti_join(orders, existing, "order_id")
    rows = lookup_join(
        rows, get_canonical_ids(couriers, "object_id", "courier_id"), "object_id"
    )
    rows = lookup_join(rows, times, "ts")
    rules = {"unknown_courier": "courier_id IS NULL", **_time_rules(policy)}
    return insert(run, DM_ORDERS, rows, rules)


def dm_courier_load(
    spark: SparkSession, source: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Insert staged couriers missing from the dimension and return the inserted rows."""
    with output_warehouse(spark, root, copy_of=source).run(
        "load couriers", strict
    ) as run:
        return load_couriers(run).read()


def dm_restaurants_load(
    spark: SparkSession, source: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Insert staged restaurants missing from the dimension and return the inserted rows."""
    with output_warehouse(spark, root, copy_of=source).run(
        "load restaurants", strict
    ) as run:
        return load_restaurants(run).read()


def dm_timestamps_load(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    strict: bool = False,
) -> DataFrame:
    """Insert new order timestamps with their calendar attributes and return the inserted rows."""
    with output_warehouse(spark, root, copy_of=source).run(
        "load order times", strict
    ) as run:
        return load_timestamps(run, run.read(STG_DELIVERIES), policy).read()


def dm_delivery_load(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    strict: bool = False,
) -> DataFrame:
    """Insert new timestamps and deliveries; return the new deliveries with their order timestamp."""
    with output_warehouse(spark, root, copy_of=source).run(
        "load deliveries", strict
    ) as run:
        staged = run.read(STG_DELIVERIES)
        with run.gathering_offences():
            load_timestamps(run, staged, policy)
        current = get_current_deliveries(staged, "order_ts", "address")
        result = load_deliveries(run, current, get_timestamp_ids(run), policy)
        return _with_business_key(result.read(), "timestamp_id", run, DM_TIMESTAMPS)


def dm_orders_load(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    strict: bool = False,
) -> DataFrame:
    """Insert new couriers, order timestamps and orders.

    Returns the inserted orders with the business keys of their courier and timestamp.
    """
    with output_warehouse(spark, root, copy_of=source).run(
        "load orders", strict
    ) as run:
        staged = run.read(STG_DELIVERIES)
        with run.gathering_offences():
            run_concurrently(
                spark,
                partial(load_couriers, run),
                partial(load_timestamps, run, staged, policy),
            )
        current = get_current_deliveries(staged, "order_id", "order_ts", "courier_id")
        inserted = load_orders(run, current, get_timestamp_ids(run), policy).read()
        inserted = _with_business_key(inserted, "courier_id", run, DM_COURIER)
        return _with_business_key(inserted, "timestamp_id", run, DM_TIMESTAMPS)


def _load_listing(run: Run, snapshot: Table, dimension: Table) -> LoadResult:
    key, name_column = dimension.attributes
    deduplicated = deduplicate_snapshot(run.read(snapshot), key, name_column)
    return insert(run, dimension, anti_join(deduplicated, run.read(dimension), key))


def _time_rules(policy: Policy) -> Rules:
    return {
        "year_range": policy.bad_year("year(ts)"),
        "unknown_time": "timestamp_id IS NULL",
    }


def _with_business_key(
    rows: DataFrame, foreign_key: str, tables: Tables, dimension: Table
) -> DataFrame:
    key_lookup = tables.read(dimension).selectExpr(
        f"id AS {foreign_key}", *dimension.key
    )
    return lookup_join(rows, key_lookup, foreign_key)
