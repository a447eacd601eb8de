"""A streaming courier ledger that restates months as late deliveries and revisions arrive.

Facts are stored in an append-only journal. When an order changes, its old fact is reversed and the
new one posted, so writes scale with the batch size and never rewrite a month of facts. Only the
small monthly totals and ledger rows of the affected months are overwritten.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wagewheel.operators.deliveries import (
    ORDER_MEASURES,
    attribute_orders,
    get_current_deliveries,
)
from wagewheel.operators.grouping import sum_measures, union_by_name, summarize
from wagewheel.operators.joins import KeyBloomFilter, lookup_join, prefilter_by_keys
from wagewheel.operators.screening import REJECTION_COLUMN, flag_invalid_rows
from wagewheel.plans.dimensions import deduplicate_snapshot
from wagewheel.plans.facts import MEASURE_RULES, MEASURES
from wagewheel.plans.ledger import SIGNED_TOTALS, compute_monthly_payouts
from wagewheel.policy import DEFAULT_POLICY, Policy
from wagewheel.schema import (
    SETTLEMENT_MONTH_PARTITION,
    LEDGER_MEASURES,
    MONTH,
    MONTH_TOTALS,
    STG_COURIERS,
    STG_DELIVERIES,
    TEXT,
    Table,
)
from wagewheel.session import checkpoint, run_concurrently
from wagewheel.sources.warehouse import (
    Increment,
    LoadResult,
    Run,
    Tables,
    Warehouse,
    output_warehouse,
)
from wagewheel.streaming.runner import (
    REPLAY_BATCHES,
    process_available,
    build_warehouse_writer,
    replay,
)

LEDGER_KEY = ("object_id", *MONTH)
FACT = {"order_id": TEXT, "object_id": TEXT, **MONTH, **MEASURES}
FACT_JOURNAL = Table(
    "dds", "fact_journal", {**FACT, "sign": "int"}, part=SETTLEMENT_MONTH_PARTITION
)
# Maps each staged row to its staging partition and to the journal partition it can affect.
DELIVERY_INDEX = Table(
    "stg",
    "delivery_index",
    {"delivery_id": TEXT, "order_id": TEXT, "staged_in": TEXT, "booked_in": TEXT},
)
LIVE_TOTALS = Table(
    "cdm",
    "live_month_totals",
    {"object_id": TEXT, **MONTH, **MONTH_TOTALS},
    key=LEDGER_KEY,
    part=SETTLEMENT_MONTH_PARTITION,
)
LIVE_LEDGER = Table(
    "cdm",
    "live_courier_ledger",
    {"object_id": TEXT, "courier_name": TEXT, **MONTH, **LEDGER_MEASURES},
    key=LEDGER_KEY,
    part=SETTLEMENT_MONTH_PARTITION,
)


def get_current_facts(tables: Tables) -> DataFrame:
    """Net the signed journal entries to return one current fact per order."""
    net_entries_df = summarize(tables.read(FACT_JOURNAL), FACT, "sum(sign) AS sign")
    return net_entries_df.filter("sign > 0").drop("sign")


def build_index_entries(staged_df: DataFrame) -> DataFrame:
    with_month_df = staged_df.selectExpr(
        "*", "year(order_ts) AS settlement_year", "month(order_ts) AS settlement_month"
    )
    partition_exprs = (
        f"{STG_DELIVERIES.part} AS staged_in",
        f"{FACT_JOURNAL.part} AS booked_in",
    )
    return with_month_df.selectExpr("delivery_id", "order_id", *partition_exprs)


def find_affected_orders(run: Run, index_load: LoadResult) -> DataFrame:
    """Return the IDs of all orders that the deliveries in ``index_load`` belong or belonged to."""
    entries_df = index_load.read().filter("delivery_id IS NOT NULL")
    if previous_paths := set(run.folders(DELIVERY_INDEX)).difference(
        index_load.folders
    ):
        previous_df = prefilter_by_keys(
            run.read_folders(DELIVERY_INDEX.schema, previous_paths),
            entries_df,
            "delivery_id",
        )
        revised_df = lookup_join(
            previous_df,
            entries_df.select("delivery_id"),
            "delivery_id",
            how="left_semi",
        )
        entries_df = union_by_name(entries_df, revised_df)
    return checkpoint(entries_df.select("order_id").dropna().distinct())


def journal_order_changes(
    run: Run, index_load: LoadResult, policy: Policy
) -> LoadResult:
    """Journal the changes to every order that a new or revised delivery belongs or belonged to.

    The new rows must already be staged and indexed. The index identifies the orders, their
    deliveries, and the staging and journal partitions to read. Bloom filters prune the index and
    staging without a shuffle; false positives are dropped after aggregating by order.
    """
    index_df = run.read(DELIVERY_INDEX)
    orders_df = find_affected_orders(run, index_load)
    order_filter = KeyBloomFilter(orders_df, "order_id")
    delivery_filter = KeyBloomFilter(order_filter.sift(index_df), "delivery_id")
    partition_exprs = (
        f"collect_set({column}) AS {column}" for column in ("staged_in", "booked_in")
    )
    months = delivery_filter.sift(index_df).selectExpr(*partition_exprs).first()
    staged_df = run.read(STG_DELIVERIES, months.staged_in).filter(
        "delivery_id IS NOT NULL"
    )
    order_totals_df = attribute_orders(
        get_current_deliveries(delivery_filter.sift(staged_df)), *ORDER_MEASURES
    )
    facts_df = order_totals_df.join(orders_df, "order_id", "left_semi").selectExpr(
        "order_id",
        "courier_id AS object_id",
        "year(order_ts) AS settlement_year",
        "month(order_ts) AS settlement_month",
        *MEASURES,
    )
    rules = {
        "unknown_courier": "courier_name IS NULL",
        "year_range": policy.bad_year("settlement_year"),
        **MEASURE_RULES,
    }
    postings_df = flag_invalid_rows(
        lookup_join(facts_df, _get_courier_names(run), "object_id"), rules
    )
    journal_df = order_filter.sift(run.read(FACT_JOURNAL, months.booked_in))
    existing_entries_df = lookup_join(
        journal_df, orders_df, "order_id", how="left_semi"
    )
    reversals_df = existing_entries_df.selectExpr(*FACT, "-sign AS sign")
    entries_df = union_by_name(
        postings_df.selectExpr(*FACT, "1 AS sign", REJECTION_COLUMN), reversals_df
    )
    net_entries_df = summarize(
        entries_df, [*FACT, REJECTION_COLUMN], "sum(sign) AS sign"
    )
    return run.append(FACT_JOURNAL, net_entries_df.filter("sign != 0"))


def restate_months(run: Run, journal_load: LoadResult, policy: Policy) -> None:
    """Apply journal entries to the monthly totals and recompute payouts for those months.

    Ledger rows that have no remaining orders or now fail validation are removed.
    """
    changes_df = journal_load.read().selectExpr(*LEDGER_KEY, *SIGNED_TOTALS)
    months = journal_load.parts
    totals_df = sum_measures(
        union_by_name(run.read(LIVE_TOTALS, months), changes_df),
        LEDGER_KEY,
        MONTH_TOTALS,
    )
    totals_df = totals_df.filter("orders_count > 0")
    payouts_df = compute_monthly_payouts(
        lookup_join(totals_df, _get_courier_names(run), "object_id"), policy
    )
    run_concurrently(
        run.spark,
        partial(run.replace, LIVE_TOTALS, totals_df, months),
        partial(run.replace, LIVE_LEDGER, payouts_df, months),
    )


def ledger_writer(
    deliveries: DataFrame, warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
) -> DataStreamWriter:
    """Build a writer that keeps the live ledger equivalent to a full rebuild after each batch.

    Rows staged by other jobs are processed with the next batch. Couriers are looked up in the
    warehouse's ``stg_couriers``; courier or tariff changes apply to a month only when a later
    batch affects it.
    """

    def process_batch(run: Run, batch: DataFrame) -> None:
        increment = Increment(run, STG_DELIVERIES, "live ledger", policy)
        write_index = run.replace if increment.is_whole else run.append
        index_load, _ = run_concurrently(
            run.spark,
            partial(
                write_index,
                DELIVERY_INDEX,
                build_index_entries(union_by_name(increment.rows, batch)),
            ),
            partial(run.append, STG_DELIVERIES, batch),
        )
        increment.acknowledge()
        journal_load = journal_order_changes(run, index_load, policy)
        if journal_load.parts:
            restate_months(run, journal_load, policy)

    return build_warehouse_writer(deliveries, warehouse, "ledger", process_batch)


def stream_courier_ledger(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    batches: int = REPLAY_BATCHES,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Stream the staged deliveries into an empty warehouse and return its live ledger."""
    warehouse = output_warehouse(spark, root, copy_of=source, only=[STG_COURIERS])
    stream_df = replay(source, STG_DELIVERIES, warehouse, batches)
    process_available(ledger_writer(stream_df, warehouse, policy))
    return warehouse.published().read(LIVE_LEDGER)


def _get_courier_names(tables: Tables) -> DataFrame:
    return deduplicate_snapshot(tables.read(STG_COURIERS), "object_id", "courier_name")
