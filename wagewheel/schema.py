"""Table definitions for the settlement warehouse.

Data flows through three layers: ``stg`` stages the feed records, ``dds`` is a snowflake schema of
insert-only dimensions and one sales fact table, and ``cdm`` holds the reporting data marts.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from wagewheel.functions.times import month_label

TEXT = "string"
TIME = "timestamp_ntz"
MONEY = "decimal(14,2)"
MONEY_TOTAL = "decimal(24,2)"
SINGLE_PARTITION = "'all'"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    ``key`` is the business key and ``optional`` lists the nullable columns. ``part`` is a SQL
    expression that assigns each row to a partition, so that a job can read or overwrite
    individual months without touching the others.
    """

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    part: str = SINGLE_PARTITION

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def attributes(self) -> list[str]:
        """All columns except the surrogate key."""
        return [name for name in self.columns if name != "id"]

    @property
    def required(self) -> list[str]:
        return [name for name in self.attributes if name not in self.optional]


class ForeignKey(NamedTuple):
    child: Table
    column: str
    parent: Table


LISTING_FIELDS = {"_id": TEXT, "name": TEXT}
DELIVERY_FIELDS = {
    "order_id": TEXT,
    "order_ts": TIME,
    "delivery_id": TEXT,
    "courier_id": TEXT,
    "address": TEXT,
    "delivery_ts": TIME,
    "rate": "int",
    "sum": MONEY,
    "tip_sum": MONEY,
}
LEDGER_MEASURES = {
    "orders_count": "int",
    "orders_total_sum": MONEY,
    "rate_avg": MONEY,
    "order_processing_fee": MONEY,
    "courier_order_sum": MONEY,
    "courier_tips_sum": MONEY,
    "courier_reward_sum": MONEY,
}
# Exact totals used to calculate a courier's monthly payout. They are additive across loads.
MONTH_TOTALS = {
    "orders_count": "bigint",
    "orders_total_sum": MONEY_TOTAL,
    "courier_tips_sum": MONEY_TOTAL,
    "rate_sum": "bigint",
    "rated_count": "bigint",
}
MONTH = {"settlement_year": "int", "settlement_month": "int"}
COURIER_MONTH = ("courier_id", *MONTH)
SETTLEMENT_MONTH_PARTITION = (
    "format_string('%04d-%02d', settlement_year, settlement_month)"
)

API_RESPONSES = Table(
    "landing",
    "api_responses",
    {
        "response_id": "bigint",
        "feed": TEXT,
        "run_ts": TIME,
        "http_status": "int",
        "body": TEXT,
    },
    key=("response_id",),
    optional=("http_status", "body"),
)
PAYOUT_TIERS = Table(
    "landing",
    "payout_tiers",
    {
        "tier_id": "bigint",
        "tariff": TEXT,
        "rate_from": "decimal(3,2)",
        "rate_to": "decimal(3,2)",
        "pay_share": "decimal(5,4)",
        "min_pay": MONEY,
    },
    key=("tier_id",),
    optional=("tariff", "rate_from", "rate_to", "pay_share", "min_pay"),
)

STG_RESTAURANTS = Table("stg", "stg_restaurants", LISTING_FIELDS, key=("_id",))
STG_COURIERS = Table("stg", "stg_couriers", LISTING_FIELDS, key=("_id",))
STG_DELIVERIES = Table(
    "stg",
    "stg_deliveries",
    {**DELIVERY_FIELDS, "loaded_at": TIME},
    key=("delivery_id",),
    optional=("rate",),
    part=month_label("delivery_ts"),
)

DM_COURIER = Table(
    "dds",
    "dm_courier",
    {"id": "bigint", "object_id": TEXT, "courier_name": TEXT},
    key=("object_id",),
)
DM_RESTAURANTS = Table(
    "dds",
    "dm_restaurants",
    {"id": "bigint", "restaurant_id": TEXT, "restaurant_name": TEXT},
    key=("restaurant_id",),
)
DM_TIMESTAMPS = Table(
    "dds",
    "dm_timestamps",
    {
        "id": "bigint",
        "ts": TIME,
        "year": "int",
        "month": "int",
        "day": "int",
        "time": TEXT,
        "date": "date",
    },
    key=("ts",),
    optional=("ts", "year", "month", "day", "time", "date"),
    part=f"coalesce({month_label('ts')}, 'undated')",
)
DM_DELIVERY = Table(
    "dds",
    "dm_delivery",
    {"id": "bigint", "timestamp_id": "bigint", "delivery_id": TEXT, "address": TEXT},
    key=("delivery_id",),
)
DM_ORDERS = Table(
    "dds",
    "dm_orders",
    {
        "id": "bigint",
        "courier_id": "bigint",
        "timestamp_id": "bigint",
        "order_id": TEXT,
    },
    key=("order_id",),
)
FCT_SALES = Table(
    "dds",
    "fct_sales",
    {
        "id": "bigint",
        "order_id": "bigint",
        "courier_id": "bigint",
        "count": "int",
        "total_sum": MONEY,
        "rate": "int",
        "tip_sum": MONEY,
    },
    key=("order_id",),
    optional=("rate",),
)

DM_COURIER_LEDGER = Table(
    "cdm",
    "dm_courier_ledger",
    {
        "id": "bigint",
        "courier_id": "bigint",
        "courier_name": TEXT,
        **MONTH,
        **LEDGER_MEASURES,
    },
    key=COURIER_MONTH,
    part=SETTLEMENT_MONTH_PARTITION,
)
# Maps each id removed by a repair to the id that replaced it.
REPLACED_IDS = Table(
    "dds",
    "replaced_ids",
    {"table_name": TEXT, "removed_id": "bigint", "kept_id": "bigint"},
    key=("table_name", "removed_id"),
    part="table_name",
)

LANDED_TABLES = (API_RESPONSES, PAYOUT_TIERS)
STAGING_TABLES = (STG_RESTAURANTS, STG_COURIERS, STG_DELIVERIES)
DIMENSIONS = (DM_COURIER, DM_RESTAURANTS, DM_TIMESTAMPS, DM_DELIVERY, DM_ORDERS)
DETAIL_TABLES = (*DIMENSIONS, FCT_SALES)
KEYED_TABLES = (*DETAIL_TABLES, DM_COURIER_LEDGER)
WAREHOUSE_TABLES = (*STAGING_TABLES, *KEYED_TABLES)

FOREIGN_KEYS = (
    ForeignKey(DM_DELIVERY, "timestamp_id", DM_TIMESTAMPS),
    ForeignKey(DM_ORDERS, "courier_id", DM_COURIER),
    ForeignKey(DM_ORDERS, "timestamp_id", DM_TIMESTAMPS),
    ForeignKey(FCT_SALES, "order_id", DM_ORDERS),
    ForeignKey(FCT_SALES, "courier_id", DM_COURIER),
    ForeignKey(DM_COURIER_LEDGER, "courier_id", DM_COURIER),
)
