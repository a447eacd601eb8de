"""Surrogate keys for consumers that need them to be gap-free and deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewheel.operators.grouping import union_by_name
from wagewheel.operators.ordering import number_rows
from wagewheel.plans.dimensions import get_canonical_ids
from wagewheel.schema import DM_ORDERS, STG_DELIVERIES, Table
from wagewheel.sources.warehouse import Tables, open_tables


def assign_surrogate_keys(tables: Tables, dimension: Table, df: DataFrame) -> DataFrame:
    """Map each business key in ``df`` to a surrogate ``id``.

    An existing key gets its lowest id. New keys are numbered in sorted order after the maximum id.
    """
    (key,) = dimension.key
    max_id = tables.read(dimension).selectExpr("coalesce(max(id), 0)").first()[0]
    business_keys = df.select(key).distinct()
    existing_ids = get_canonical_ids(tables.read(dimension), *dimension.key, "id")
    new_keys = number_rows(
        business_keys.join(existing_ids, key, "left_anti"), [key], "place"
    )
    return union_by_name(
        business_keys.join(existing_ids, key).selectExpr(key, "id", "false AS is_new"),
        new_keys.selectExpr(key, f"place + {max_id}L AS id", "true AS is_new"),
    )


def order_surrogate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return every staged order with its surrogate key, numbering new orders without gaps."""
    tables = open_tables(spark, source)
    return assign_surrogate_keys(tables, DM_ORDERS, tables.read(STG_DELIVERIES))
