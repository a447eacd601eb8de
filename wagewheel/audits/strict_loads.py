"""A dry run that shows which loads would go through if any broken constraint stopped them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wagewheel import schema
from wagewheel.operators.grouping import sum_measures, union_by_name
from wagewheel.operators.screening import ConstraintViolation
from wagewheel.plans import dimensions, facts, ledger, staging
from wagewheel.session import run_concurrently
from wagewheel.sources.warehouse import output_warehouse

TARGETS = {
    staging.stg_restaurants_refresh: schema.STG_RESTAURANTS,
    staging.stg_couriers_refresh: schema.STG_COURIERS,
    staging.stg_deliveries_append: schema.STG_DELIVERIES,
    dimensions.dm_courier_load: schema.DM_COURIER,
    dimensions.dm_restaurants_load: schema.DM_RESTAURANTS,
    dimensions.dm_timestamps_load: schema.DM_TIMESTAMPS,
    dimensions.dm_delivery_load: schema.DM_DELIVERY,
    dimensions.dm_orders_load: schema.DM_ORDERS,
    facts.fct_sales_load: schema.FCT_SALES,
    ledger.courier_ledger_upsert: schema.DM_COURIER_LEDGER,
}


def loads_stop_at_violation(spark: SparkSession, source: str) -> DataFrame:
    """Try each load strictly, on its own copy of the tables, and report whether it is published.

    A ``stopped`` load has offenders, and its table has as many rows after as before.
    """

    def trial(load: Callable[..., DataFrame], target: schema.Table) -> DataFrame:
        warehouse = output_warehouse(spark, copy_of=source)
        before, offenders = warehouse.published(), 0
        try:
            load(spark, source, warehouse.folder.root, strict=True)
        except ConstraintViolation as violation:
            offenders = sum(violation.offenders.values())
        counts = union_by_name(
            before.read(target).selectExpr("count(*) AS rows_before"),
            warehouse.published().read(target).selectExpr("count(*) AS rows_after"),
        )
        return counts.selectExpr(
            f"'{load.__name__}' AS load_name",
            f"'{'stopped' if offenders else 'published'}' AS status",
            f"{offenders}L AS offender_count",
            "*",
        )

    trials = union_by_name(
        *run_concurrently(spark, *(partial(trial, *pair) for pair in TARGETS.items()))
    )
    counts = {"rows_before": "bigint", "rows_after": "bigint"}
    return sum_measures(trials, ["load_name", "status", "offender_count"], counts)
