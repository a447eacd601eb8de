"""Incremental load of the detail layer, avoiding a daily rescan of the staging history.

An order is fully processed once it has a fact, so a load needs only the newly staged rows and the
backlog: the current deliveries of orders quarantined by earlier loads.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row

from wagewheel.functions.times import month_label, time_literal
from wagewheel.operators.deliveries import get_current_deliveries
from wagewheel.operators.grouping import union_by_name
from wagewheel.operators.joins import semi_join, prefilter_by_keys
from wagewheel.plans import dimensions, facts
from wagewheel.policy import Policy
from wagewheel.schema import (
    DM_ORDERS,
    DM_TIMESTAMPS,
    FCT_SALES,
    STG_COURIERS,
    STG_DELIVERIES,
    STG_RESTAURANTS,
    Table,
)
from wagewheel.session import checkpoint, run_concurrently
from wagewheel.sources.warehouse import Increment, LoadResult, Run

READER_NAME = "detail layer"
REJECTED_DIMENSION_ORDERS = "orders refused a dimension row"
REJECTED_FACT_ORDERS = "orders refused a fact"
PENDING_ORDER_SCHEMA = "source_order_id string, order_id bigint, courier_id bigint"
BACKLOG = Table(
    "stg",
    "unsettled_deliveries",
    STG_DELIVERIES.columns,
    key=("delivery_id",),
    optional=("rate",),
)


class DetailLoad:
    """Load dimensions, then facts. Each step can be published separately; staging is read lazily."""

    def __init__(self, run: Run, policy: Policy):
        self.run = run
        self.policy = policy

    @cached_property
    def staged(self) -> Increment:
        return Increment(self.run, STG_DELIVERIES, READER_NAME, self.policy)

    @cached_property
    def few(self) -> bool:
        return not self.staged.is_whole

    @cached_property
    def reach(self) -> Row:
        """The earliest new delivery time (``since``) and the new and backlog order ``months``."""
        df = union_by_name(self.staged.rows, self.run.read(BACKLOG).select("order_ts"))
        months_expr = f"collect_set({month_label('order_ts')}) AS months"
        return df.selectExpr("min(delivery_ts) AS since", months_expr).first()

    @cached_property
    def current(self) -> DataFrame:
        """The current version of each delivery that has new rows or whose order has no fact.

        Versions are ranked by delivery time first, so a row delivered before the earliest new row
        can't supersede a new one. Only rows from that time on are scanned for the new rows' ids.
        """
        if not self.few:
            return get_current_deliveries(self.run.read(STG_DELIVERIES))
        candidates = self.run.read(BACKLOG)
        if self.reach.since:
            is_recent = f"delivery_ts >= {time_literal(self.reach.since)}"
            new_rows = self.staged.rows.filter("delivery_id IS NOT NULL")
            prior_versions = semi_join(
                self.staged.earlier_rows().filter(is_recent), new_rows, "delivery_id"
            )
            candidates = union_by_name(
                candidates, new_rows.filter(is_recent), prior_versions
            )
        return checkpoint(get_current_deliveries(candidates, few=True))

    def load_dimensions(self) -> None:
        """Load couriers, restaurants and order timestamps, then deliveries and orders."""
        run = self.run
        months = self.reach.months if self.few else None
        steps = [
            partial(self._load_listing, STG_COURIERS, dimensions.load_couriers),
            partial(self._load_listing, STG_RESTAURANTS, dimensions.load_restaurants),
            lambda: self.current,
        ]
        if not self.staged.is_empty:
            new_rows = self.staged.rows
            steps.append(
                partial(dimensions.load_timestamps, run, new_rows, self.policy, months)
            )
        run_concurrently(run.spark, *steps)
        self._load_deliveries_and_orders()

    def load_facts(self) -> None:
        """Load facts for pending orders and rebuild the backlog."""
        run = self.run
        if REJECTED_DIMENSION_ORDERS not in run.state.progress:
            self._load_deliveries_and_orders()
        result = self._load_pending_facts()
        rejected_orders = run.rejected(
            run.state.progress.pop(REJECTED_DIMENSION_ORDERS), "order_id string"
        ).union(run.rejected(result.quarantine, "source_order_id string"))
        run.replace(BACKLOG, semi_join(self.current, rejected_orders, "order_id"))
        self.staged.acknowledge()

    def _load_listing(
        self, snapshot: Table, loader: Callable[[Run], LoadResult]
    ) -> None:
        increment = Increment(self.run, snapshot, READER_NAME, self.policy)
        if not increment.is_empty:
            loader(self.run)
            increment.acknowledge()

    def _load_deliveries_and_orders(self) -> None:
        run = self.run
        if self.few:
            order_times = self.current.selectExpr("order_ts AS ts")
            existing = prefilter_by_keys(
                run.read(DM_TIMESTAMPS, self.reach.months), order_times, "ts"
            )
            times = dimensions.get_canonical_ids(existing, "ts", "timestamp_id")
        else:
            times = dimensions.get_timestamp_ids(run)
        orders_result, _ = run_concurrently(
            run.spark,
            partial(
                dimensions.load_orders, run, self.current, times, self.policy, self.few
            ),
            partial(
                dimensions.load_deliveries,
                run,
                self.current,
                times,
                self.policy,
                self.few,
            ),
        )
        run.state.progress[REJECTED_DIMENSION_ORDERS] = orders_result.quarantine

    def _load_pending_facts(self) -> LoadResult:
        """Load missing facts. Only orders added or rejected since the last load can lack one."""
        run = self.run
        orders = Increment(run, DM_ORDERS, READER_NAME, self.policy)
        sales = Increment(run, FCT_SALES, READER_NAME, self.policy)
        if orders.is_whole or sales.is_whole:
            pending = facts.find_pending_orders(run)
        else:
            new_orders = orders.rows.selectExpr(
                "order_id AS source_order_id", "id AS order_id", "courier_id"
            )
            rejected = run.rejected(
                run.state.progress[REJECTED_FACT_ORDERS], PENDING_ORDER_SCHEMA
            )
            pending = union_by_name(new_orders, rejected).join(
                sales.rows, "order_id", "left_anti"
            )
        result = facts.load_facts(run, pending, self.current)
        run.state.progress[REJECTED_FACT_ORDERS] = result.quarantine
        orders.acknowledge()
        sales.acknowledge()
        return result
