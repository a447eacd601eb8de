"""The sales fact table: one row per order, aggregated from the order's current deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewheel.operators.deliveries import ORDER_MEASURES, get_current_deliveries
from wagewheel.operators.grouping import summarize
from wagewheel.operators.joins import flag_existing_ids, lookup_join, prefilter_by_keys
from wagewheel.operators.screening import (
    fits_types,
    not_negative,
    not_null,
    flag_invalid_rows,
)
from wagewheel.plans.dimensions import insert
from wagewheel.schema import DM_ORDERS, DM_TIMESTAMPS, FCT_SALES, STG_DELIVERIES, Table
from wagewheel.sources.warehouse import LoadResult, Run, Tables, output_warehouse

MEASURES = {name: FCT_SALES.columns[name] for name in ("total_sum", "rate", "tip_sum")}
MEASURE_RULES = {**not_negative(*MEASURES), **fits_types(MEASURES)}

FACT_CORRECTIONS = Table(
    "dds",
    "fct_sales_corrections",
    {
        "fact_id": "bigint",
        "order_id": "bigint",
        **{
            f"{prefix}_{name}": dtype
            for name, dtype in MEASURES.items()
            for prefix in ("old", "new")
        },
    },
    optional=("old_rate", "new_rate"),
)


def aggregate_order_measures(current_deliveries: DataFrame) -> DataFrame:
    """Aggregate the goods total, tips and integer rating per order, across all its couriers."""
    return summarize(
        current_deliveries, ["order_id AS source_order_id"], *ORDER_MEASURES
    )


def join_fact_dimensions(
    tables: Tables, subset: DataFrame | None = None, how: str = "left"
) -> DataFrame:
    """Join all facts, or a small ``subset`` of them, to their order's courier and timestamp.

    The courier key comes from the order, as the fact's own copy isn't trusted. An unmatched
    foreign key yields nulls, or drops the fact if ``how`` is ``inner``.
    """
    facts = tables.read(FCT_SALES) if subset is None else subset
    orders = tables.read(DM_ORDERS).selectExpr(
        "id AS order_id", "order_id AS source_order_id", "courier_id", "timestamp_id"
    )
    times = tables.read(DM_TIMESTAMPS).selectExpr(
        "id AS timestamp_id",
        "ts AS order_ts",
        "year AS settlement_year",
        "month AS settlement_month",
        "day",
        "date AS order_date",
    )
    if subset is not None:
        orders = prefilter_by_keys(orders, subset, "order_id")
        times = prefilter_by_keys(
            times,
            lookup_join(orders, subset, "order_id", how="left_semi"),
            "timestamp_id",
        )
    facts = facts.selectExpr("id AS fact_id", "order_id", "count", *MEASURES)
    return lookup_join(
        lookup_join(facts, orders, "order_id", how=how), times, "timestamp_id", how=how
    )


def get_monthly_facts(tables: Tables) -> DataFrame:
    """Return the facts that can be attributed to a courier and month."""
    facts = join_fact_dimensions(tables, how="inner")
    return facts.filter("settlement_year IS NOT NULL AND settlement_month IS NOT NULL")


def get_daily_facts(tables: Tables) -> DataFrame:
    """Return the facts that can be attributed to a courier and day."""
    return join_fact_dimensions(tables, how="inner").filter("order_date IS NOT NULL")


def find_pending_orders(tables: Tables) -> DataFrame:
    """Return orders with no fact for any of their dimension rows, each with its lowest id."""
    fact_order_ids = tables.read(FCT_SALES).selectExpr("order_id AS id")
    orders = summarize(
        flag_existing_ids(tables.read(DM_ORDERS), fact_order_ids, "id", "settled"),
        ["order_id AS source_order_id"],
        "min(id) AS order_id",
        "min_by(courier_id, id) AS courier_id",
        "count(settled) AS facts",
    )
    return orders.filter("facts = 0").drop("facts")


def load_facts(
    run: Run, pending: DataFrame, current_deliveries: DataFrame
) -> LoadResult:
    """Insert a fact for each pending order.

    Unrated orders are inserted too, since their amounts still count. Only strict runs reject them.
    """
    rows = pending.join(
        aggregate_order_measures(current_deliveries), "source_order_id", "left"
    )
    rules = {"no_deliveries": "total_sum IS NULL", **MEASURE_RULES}
    if run.strict:
        rules |= not_null("rate")
    return insert(run, FCT_SALES, rows.selectExpr("*", "1 AS count"), rules)


def restate_facts(run: Run, current_deliveries: DataFrame) -> LoadResult:
    """Update existing facts to match their orders' current deliveries and log the corrections.

    A correction with a negative or overflowing measure is quarantined, leaving its fact unchanged.
    """
    facts = run.read(FCT_SALES)
    existing = facts.selectExpr(
        "id AS fact_id", "order_id", *(f"{m} AS old_{m}" for m in MEASURES)
    )
    orders = run.read(DM_ORDERS).selectExpr(
        "id AS order_id", "order_id AS source_order_id"
    )
    joined = lookup_join(existing, orders, "order_id", how="inner")
    joined = lookup_join(
        joined,
        aggregate_order_measures(current_deliveries),
        "source_order_id",
        how="inner",
    )
    changed = joined.filter(
        " OR ".join(f"{m} IS DISTINCT FROM old_{m}" for m in MEASURES)
    )
    flagged = flag_invalid_rows(changed, MEASURE_RULES).withColumnsRenamed(
        {m: f"new_{m}" for m in MEASURES}
    )
    corrections = run.append(FACT_CORRECTIONS, flagged)

    if corrections.row_count:
        accepted = corrections.read().selectExpr("fact_id AS id", "* EXCEPT (order_id)")
        restated = facts.join(accepted, "id", "left").selectExpr(
            *(name for name in FCT_SALES.columns if name not in MEASURES),
            *(f"IF(fact_id IS NULL, {m}, new_{m}) AS {m}" for m in MEASURES),
        )
        run.replace(FCT_SALES, restated)
    return corrections


def fct_sales_load(
    spark: SparkSession, source: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Insert a fact for each order that has none and return the inserted facts."""
    with output_warehouse(spark, root, copy_of=source).run("load facts", strict) as run:
        current_deliveries = get_current_deliveries(run.read(STG_DELIVERIES))
        return load_facts(run, find_pending_orders(run), current_deliveries).read()


def fct_sales_restate(
    spark: SparkSession, source: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Correct facts with revised orders or inflated totals; return their old and new values."""
    with output_warehouse(spark, root, copy_of=source).run(
        "restate facts", strict
    ) as run:
        corrections = restate_facts(
            run, get_current_deliveries(run.read(STG_DELIVERIES))
        )
        return corrections.read().withColumnRenamed("fact_id", "id")
