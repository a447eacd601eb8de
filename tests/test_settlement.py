"""End-to-end settlement tests: reference results, idempotency, recovery and strict mode."""

import json
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.by_hand import ReferenceWarehouse, group_by
from tests.support import (
    NOON,
    as_record,
    assert_same_rows,
    make_delivery,
    read_rows,
    responses,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)
from wagewheel.operators.screening import ConstraintViolation
from wagewheel.plans import settlement
from wagewheel.plans.detail import BACKLOG, DetailLoad
from wagewheel.plans.dimensions import dm_orders_load
from wagewheel.plans.facts import fct_sales_load
from wagewheel.plans.ledger import with_source_courier_id
from wagewheel.plans.repair import detail_layer_dedup
from wagewheel.plans.settlement import RunStopped, run_settlement, stop_at
from wagewheel.plans.sql import FEED_REJECTS, GROWTH_IN_DAILY_RUN, WATERMARK
from wagewheel.plans.staging import FEED_QUARANTINE
from wagewheel.policy import DEFAULT_POLICY
from wagewheel.schema import (
    API_RESPONSES,
    DETAIL_TABLES,
    DM_COURIER,
    DM_COURIER_LEDGER,
    DM_DELIVERY,
    DM_ORDERS,
    DM_TIMESTAMPS,
    FCT_SALES,
    STG_DELIVERIES,
    WAREHOUSE_TABLES,
)
from wagewheel.sources.warehouse import Warehouse, open_tables, output_warehouse

DAY = timedelta(days=1)
ANN = {"_id": "ann", "name": "Ann"}
BOB = {"_id": "bob", "name": "Bob"}


def contents(snapshot):
    stored_tables = (*WAREHOUSE_TABLES, FEED_QUARANTINE)
    return {
        table.name: collect_sorted_tuples(snapshot.read(table))
        for table in stored_tables
    }


def landed(day_offset, couriers, *deliveries):
    run_ts = NOON + day_offset * DAY
    return [
        ("couriers", run_ts, couriers),
        ("deliveries", run_ts, [*map(as_record, deliveries)]),
    ]


def test_backfill_matches_reference(spark, source):
    reference = ReferenceWarehouse()
    responses_by_run = group_by(
        read_rows(source, "api_responses"), lambda response: response["run_ts"]
    )
    for run_ts in sorted(responses_by_run):
        reference.run(responses_by_run[run_ts])
    ledger_df = settlement.settlement_run_by_run(spark, source)
    assert_same_rows(collect_dicts(ledger_df), reference.ledger.values())


def test_incremental_load_matches_reference(spark, source):
    reference = ReferenceWarehouse()
    reference.list_couriers(read_rows(source, "stg_couriers"))
    staged = read_rows(source, "stg_deliveries")
    reference.staged = [
        row for row in staged if row["loaded_at"] < datetime(2023, 7, 1)
    ]
    reference.settle()
    old_facts = set(reference.facts)
    old_ledger = dict(reference.ledger)
    reference.staged, reference.ledger = staged, {}
    reference.settle()

    expected = [
        reference.ledger[key]
        | {"orders_added": len(orders)}
        | {"previous_reward_sum": old_ledger.get(key, {}).get("courier_reward_sum")}
        for key, orders in group_by(
            reference.facts.keys() - old_facts, reference.orders.get
        ).items()
        if key in reference.ledger
    ]
    assert_same_rows(
        collect_dicts(settlement.ledger_touched_months(spark, source)), expected
    )


def test_daily_run_is_idempotent(spark, odd, root):
    settlement.settlement_daily_run(spark, odd, root)
    first = open_tables(spark, root)
    settlement.settlement_daily_run(spark, odd, root)
    second = open_tables(spark, root)

    assert contents(second) == contents(first)
    assert collect_sorted_tuples(second.quarantine()) == collect_sorted_tuples(
        first.quarantine()
    )
    assert {
        "unknown_courier",
        "year_range",
        "no_deliveries",
        "name_length",
        "unknown_month",
    } <= {reason for (reason,) in collect_sorted_tuples(first.quarantine(), "reason")}


def test_interrupted_run_exposes_only_published_steps_and_resumes(spark, odd, root):
    warehouse = output_warehouse(spark, root, copy_of=odd)
    initial = contents(warehouse.published())
    responses_df = open_tables(spark, odd).read(API_RESPONSES)
    with pytest.raises(RunStopped):
        run_settlement(responses_df, warehouse, listener=stop_at("facts", "written"))
    interrupted = contents(warehouse.published())
    resumed_steps = []
    run_settlement(
        responses_df,
        Warehouse(spark, root),
        listener=lambda *event: resumed_steps.append(event[0]),
    )
    final = contents(warehouse.published())

    assert set(resumed_steps) == {"facts", "ledger"}
    for table in (FCT_SALES, DM_COURIER_LEDGER):
        assert initial[table.name] == interrupted[table.name] != final[table.name]
    for table in (STG_DELIVERIES, DM_COURIER, DM_TIMESTAMPS):
        assert initial[table.name] != interrupted[table.name] == final[table.name]


def test_restart_preserves_deliveries_orders_and_backlog(spark, tables, warehouse):
    response_rows = responses(
        *landed(1, [ANN], make_delivery(1), make_delivery(2, courier_id="bob"))
    )
    responses_df = open_tables(spark, tables(api_responses=response_rows)).read(
        API_RESPONSES
    )
    with pytest.raises(RunStopped):
        run_settlement(responses_df, warehouse, listener=stop_at("facts", "written"))
    interrupted = warehouse.published()
    run_settlement(responses_df, warehouse)
    final = warehouse.published()

    for table in (DM_DELIVERY, DM_ORDERS):
        assert interrupted.folders(table) == final.folders(table) != []
    assert (interrupted.read(FCT_SALES).count(), final.read(FCT_SALES).count()) == (
        0,
        1,
    )
    assert collect_sorted_tuples(final.read(BACKLOG), "delivery_id") == [("2",)]


def test_restart_settles_rows_staged_during_interruption(spark, tables, warehouse):
    late_delivery = make_delivery(2, order_ts=NOON - DAY)
    response_rows = responses(*landed(1, [ANN], make_delivery(1)))
    source_tables = open_tables(
        spark, tables(api_responses=response_rows, stg_deliveries=[late_delivery])
    )
    with pytest.raises(RunStopped):
        run_settlement(
            source_tables.read(API_RESPONSES),
            warehouse,
            listener=stop_at("facts", "written"),
        )
    with warehouse.run("another job") as run:
        run.append(STG_DELIVERIES, source_tables.read(STG_DELIVERIES))
    run_settlement(source_tables.read(API_RESPONSES), warehouse)
    assert collect_sorted_tuples(
        with_source_courier_id(warehouse.published()), "orders_count"
    ) == [(2,)]


def test_report_counts_all_written_and_rejected_rows(spark, odd, root):
    report = settlement.settlement_run_report(spark, odd, root).collect()
    written = {
        row.table_name: row.row_count for row in report if row.outcome == "written"
    }
    counts_by_table = {
        row["table_name"]: row for row in run_sql(odd, GROWTH_IN_DAILY_RUN)
    }
    for table in (STG_DELIVERIES, *DETAIL_TABLES):
        counts = counts_by_table[table.name]
        assert written[table.name] == counts["rows_after"] - counts["rows_before"]

    logged_rejects = sum(
        load.rejected_count for load in Warehouse(spark, root).load_log().collect()
    )
    rejected = {row[:2]: row.row_count for row in report if row.outcome != "written"}
    feed_rejects = Counter(
        (f"stg_{row['feed']}", row["reason"]) for row in run_sql(odd, FEED_REJECTS)
    )
    assert feed_rejects and feed_rejects.items() <= rejected.items()
    assert sum(rejected.values()) - feed_rejects.total() == logged_rejects > 0
    assert [{"at": report[0].watermark}] == run_sql(odd, f"SELECT {WATERMARK} AS at")


def test_backlog_is_retried_and_settled_history_is_unchanged(spark, tables, root):
    april = NOON - 30 * DAY
    next_day = {"delivery_ts": NOON + DAY}
    pages = landed(
        1,
        [ANN],
        make_delivery("april", order_ts=april),
        make_delivery("unlisted", courier_id="bob", order_ts=NOON - DAY),
        make_delivery("refund", order_id="split", sum=-300, order_ts=NOON - DAY),
        make_delivery("settled"),
    ) + landed(
        2,
        [ANN | {"name": "Renamed"}, BOB],
        make_delivery("rest", order_id="split", sum=500, **next_day),
        make_delivery("settled", sum=9, **next_day),
    )
    ledger_df = settlement.settlement_run_by_run(
        spark, tables(api_responses=responses(*pages)), root
    )
    warehouse = Warehouse(spark, root)

    columns = ("courier_name", "settlement_month", "orders_count", "orders_total_sum")
    assert collect_sorted_tuples(ledger_df, *columns) == [
        ("Ann", 4, 1, 1000),
        ("Ann", 5, 2, 1200),
        ("Bob", 5, 1, 1000),
    ]
    assert warehouse.published().read(BACKLOG).isEmpty()
    rejected_df = warehouse.published().quarantine()
    assert collect_sorted_tuples(rejected_df, "run", "table_name", "reason") == [
        (str(NOON + DAY), "dm_orders", "unknown_courier"),
        (str(NOON + DAY), "fct_sales", "negative_total_sum"),
    ]
    rejected_order = rejected_df.filter("table_name = 'dm_orders'").first()
    assert json.loads(rejected_order.content)["object_id"] == "bob"
    log_df = warehouse.load_log().filter("table_name = 'dm_courier_ledger'")
    assert collect_sorted_tuples(log_df, "row_count", "watermark") == [
        (2, datetime(2022, 6, 1)),
        (2, NOON + timedelta(minutes=30)),
    ]
    with warehouse.run("look") as run:
        assert DetailLoad(run, DEFAULT_POLICY).current.isEmpty()


@pytest.mark.parametrize(
    "jobs", [[dm_orders_load], [dm_orders_load, fct_sales_load], [detail_layer_dedup]]
)
def test_standalone_jobs_between_runs_do_not_drop_or_duplicate_facts(
    spark, tables, root, jobs
):
    first_batch = [make_delivery(1), make_delivery(2, order_id="split", sum=-1)]
    second_source = tables(
        stg_deliveries=[make_delivery(3), make_delivery(4, order_id="split")]
    )
    warehouse = output_warehouse(
        spark, root, tables(stg_deliveries=first_batch, stg_couriers=[ANN])
    )
    with warehouse.run("first") as run:
        settlement.settle_staging(run)
        run.append(
            STG_DELIVERIES, open_tables(spark, second_source).read(STG_DELIVERIES)
        )
    for job in jobs:
        job(spark, root, root)
    with warehouse.run("second") as run:
        settlement.settle_staging(run)
    assert collect_sorted_tuples(
        with_source_courier_id(run), "orders_count", "orders_total_sum"
    ) == [(3, 2999)]


def test_late_stale_version_of_settled_delivery_creates_no_order(spark, tables):
    early = datetime(2023, 6, 1)
    late = datetime(2023, 7, 2)
    staged = [
        make_delivery(1, loaded_at=early),
        make_delivery(1, order_id="other", delivery_ts=NOON, loaded_at=late),
    ]
    source = tables(stg_deliveries=staged, stg_couriers=[ANN])
    assert settlement.ledger_touched_months(spark, source).isEmpty()


def test_strict_run_fails_on_constraint_violation_without_publishing(
    spark, tables, warehouse
):
    source = tables(
        api_responses=responses(
            *landed(1, [ANN], make_delivery(1), make_delivery(2, sum=-1))
        )
    )
    responses_df = open_tables(spark, source).read(API_RESPONSES)
    with pytest.raises(ConstraintViolation, match="fct_sales"):
        run_settlement(responses_df, warehouse, strict=True)
    assert warehouse.published().read(FCT_SALES).isEmpty()

    run_settlement(responses_df, warehouse)
    ledger_df = with_source_courier_id(warehouse.published())
    assert collect_sorted_tuples(ledger_df, "object_id", "orders_count") == [("ann", 1)]
