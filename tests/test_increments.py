"""Tests that incremental loads over a long history stay cheap, measured in rows, not run time."""

import random
from contextlib import contextmanager
from datetime import timedelta
from types import SimpleNamespace

import pytest

from tests.support import (
    NOON,
    as_record,
    make_delivery,
    responses,
    collect_sorted_tuples,
)
from tests.test_streams import StreamHarness
from wagewheel.operators.deliveries import get_current_deliveries
from wagewheel.operators.joins import KeySet
from wagewheel.operators.ridge import fit_crossed_effects
from wagewheel.plans import dimensions, settlement, staging
from wagewheel.plans.detail import DetailLoad
from wagewheel.policy import DEFAULT_POLICY
from wagewheel.schema import STG_COURIERS, STG_DELIVERIES
from wagewheel.session import get_shared_folder
from wagewheel.sources.feeds import decode
from wagewheel.sources.files import Folder
from wagewheel.sources.warehouse import Tables, Warehouse, open_tables
from wagewheel.streaming import activity, ledger

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
HISTORY = [make_delivery(n, order_ts=NOON - n * HOUR / 2) for n in range(6000)]
ANN = {"_id": "ann", "name": "Ann"}
# Synthetic addresses dominate the row size, so shuffle bytes show how often full rows are shuffled.
LARGE_DELIVERIES = [
    make_delivery(n, address=random.Random(n).randbytes(8000).hex()) for n in range(500)
]
TOTAL_ADDRESS_BYTES = sum(len(row["address"]) for row in LARGE_DELIVERIES)


@pytest.fixture(autouse=True)
def as_if_the_tables_were_large(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@contextmanager
def measured(spark):
    """Measure the shuffle records and bytes written by Spark tasks inside the block."""
    spark_context = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()

    def iter_stages():
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages_newest_first = spark_context.statusStore().stageList(
            None, False, False, no_quantiles, None
        )
        iterator = stages_newest_first.iterator()
        while iterator.hasNext():
            yield iterator.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    yield metrics
    metrics.shuffled = metrics.shuffled_bytes = 0
    for stage in iter_stages():
        if stage.stageId() <= last_stage_id:
            break
        metrics.shuffled += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()


@pytest.fixture
def decoded_ids(monkeypatch):
    ids = []

    def decode_spy(pages_df, *feeds):
        ids.extend(row.response_id for row in pages_df.select("response_id").collect())
        return decode(pages_df, *feeds)

    monkeypatch.setattr(staging, "decode", decode_spy)
    return ids


def test_daily_run_decodes_and_shuffles_only_new_data(spark, tables, root, decoded_ids):
    def make_page(run_ts, delivery_id):
        return (
            "deliveries",
            run_ts,
            [as_record(make_delivery(delivery_id, order_ts=NOON + DAY))],
        )

    def run_and_count_orders(*pages):
        source = tables(api_responses=responses(*pages), stg_deliveries=HISTORY)
        settled_df = settlement.settlement_daily_run(spark, source, root)
        return sum(row.orders_count for row in settled_df.collect())

    initial_pages = ("couriers", NOON, [ANN]), make_page(NOON, "first")
    assert run_and_count_orders(*initial_pages) == 6001
    with measured(spark) as metrics:
        assert (
            run_and_count_orders(*initial_pages, make_page(NOON + DAY, "second"))
            == 6002
        )
    assert sorted(decoded_ids) == [1, 2, 3]
    assert 0 < metrics.shuffled < 100
    assert (
        run_and_count_orders(
            *initial_pages,
            make_page(NOON + DAY, "second"),
            make_page(NOON, "landed late"),
        )
        == 6003
    )

    late_tables = open_tables(
        spark, tables(stg_deliveries=[make_delivery("old", order_ts=NOON - 365 * DAY)])
    )
    with Warehouse(spark, root).run("late row") as run:
        run.append(STG_DELIVERIES, late_tables.read(STG_DELIVERIES))
        assert collect_sorted_tuples(
            DetailLoad(run, DEFAULT_POLICY).current, "delivery_id"
        ) == [("old",)]


def test_late_pages_complete_or_invalidate_staged_snapshot(spark, tables, root):
    pages = [
        ("couriers", NOON, [ANN]),
        ("couriers", NOON + DAY, [{"_id": "bob", "name": "Bob"}]),
        ("couriers", NOON + DAY, [{"_id": "cy", "name": "Cy"}]),
        ("couriers", NOON + DAY, None, 500),
    ]
    for page_count, expected_ids in (
        (2, ["bob"]),
        (2, ["bob"]),
        (3, ["bob", "cy"]),
        (4, ["ann"]),
    ):
        staging.stg_couriers_refresh(
            spark, tables(api_responses=responses(*pages[:page_count])), root
        )
        snapshot = open_tables(spark, root).read(STG_COURIERS).collect()
        assert sorted(row["_id"] for row in snapshot) == expected_ids


def test_ledger_batch_reads_only_affected_month_partition(
    spark, tables, tmp_path, monkeypatch
):
    stream = StreamHarness(
        spark, tmp_path, tables(stg_couriers=[ANN]), ledger.ledger_writer
    )
    stream.send(HISTORY)
    read_folders = Tables.read_folders
    scanned_folders = set()

    def read_folders_spy(self, schema, names):
        scanned_folders.update(
            name for name in names if "stg_deliveries" in name or "fact_journal" in name
        )
        return read_folders(self, schema, names)

    monkeypatch.setattr(Tables, "read_folders", read_folders_spy)
    with measured(spark) as metrics:
        ledger_df = stream.send([HISTORY[1000] | {"tip_sum": 100}])
    assert {name.rpartition("=")[2] for name in scanned_folders} == {"2023-04"}
    assert metrics.shuffled < 100
    assert collect_sorted_tuples(
        ledger_df.filter("courier_tips_sum = 100"), "orders_count"
    ) == [(30 * 48,)]


def test_long_shift_is_extended_incrementally_without_leaking_state_folders(
    spark, empty, tmp_path
):
    def make_delivery_at(delivery_id, hours):
        return make_delivery(delivery_id, order_ts=NOON + hours * HOUR)

    def list_state_folders():
        return [
            name
            for name in Folder(spark, get_shared_folder(spark)).names("")
            if "state" in name
        ]

    stream = StreamHarness(spark, tmp_path, empty, activity.shift_writer)
    folders_before = list_state_folders()
    assert (
        stream.send(
            [*HISTORY, make_delivery_at(7, 4), make_delivery_at("apart", 5)]
        ).count()
        == 2
    )
    with measured(spark) as metrics:
        shifts_df = stream.send(
            [make_delivery_at("bridge", 2), make_delivery_at(5000, 1), HISTORY[3]]
        )
    assert collect_sorted_tuples(shifts_df, "shift_end", "delivery_count") == [
        (NOON + 5.5 * HOUR, 6002)
    ]
    assert metrics.shuffled < 100
    assert list_state_folders() == folders_before


def test_deduplication_shuffles_only_deliveries_with_multiple_rows(spark, tables):
    revised = LARGE_DELIVERIES[0] | {"tip_sum": 7, "loaded_at": NOON + 2 * DAY}
    input_tables = open_tables(
        spark, tables(stg_deliveries=[revised, *LARGE_DELIVERIES, LARGE_DELIVERIES[1]])
    )
    with measured(spark) as metrics:
        current = collect_sorted_tuples(
            get_current_deliveries(input_tables.read(STG_DELIVERIES)), *revised
        )
    assert set(current) == {
        tuple(row.values()) for row in [revised, *LARGE_DELIVERIES[1:]]
    }
    assert len(current) == 500
    assert metrics.shuffled_bytes < TOTAL_ADDRESS_BYTES / 10


def test_large_ledger_batches_shuffle_full_rows_only_for_staging(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr("wagewheel.operators.joins.BROADCAST_BYTES", 480)
    stream = StreamHarness(
        spark, tmp_path, tables(stg_couriers=[ANN]), ledger.ledger_writer
    )
    stream.send(LARGE_DELIVERIES[:100])
    reassigned = LARGE_DELIVERIES[0] | {
        "order_id": "order-1",
        "loaded_at": NOON + 2 * DAY,
    }
    with measured(spark) as metrics:
        ledger_df = stream.send([*LARGE_DELIVERIES[100:], reassigned])
    assert collect_sorted_tuples(ledger_df, "orders_count", "orders_total_sum") == [
        (499, 500_000)
    ]
    assert metrics.shuffled_bytes < TOTAL_ADDRESS_BYTES


def test_key_set_above_broadcast_threshold_does_not_shuffle_history(spark, tables):
    staged_df = open_tables(spark, tables(stg_deliveries=HISTORY)).read(STG_DELIVERIES)
    keys = KeySet(
        staged_df.filter("length(delivery_id) = 1"), "delivery_id", broadcast_bytes=10
    )
    with measured(spark) as metrics:
        assert collect_sorted_tuples(keys.pick(staged_df), "delivery_id") == [
            (str(n),) for n in range(10)
        ]
    assert metrics.shuffled < 100


def test_first_daily_run_shuffles_each_new_address_once(spark, tables):
    source = tables(
        stg_deliveries=LARGE_DELIVERIES,
        stg_couriers=[ANN],
        dm_delivery=[(1, 1, "0", "kept")],
    )
    with measured(spark) as metrics:
        report = settlement.settlement_run_report(spark, source).collect()
    rows_written = {
        row.table_name: row.row_count for row in report if row.outcome == "written"
    }
    assert (rows_written["dm_delivery"], rows_written["fct_sales"]) == (499, 500)
    assert metrics.shuffled_bytes < 1.5 * TOTAL_ADDRESS_BYTES


def test_random_ids_are_compressed_on_disk(spark, warehouse):
    couriers_df = spark.range(20_000).selectExpr(
        "md5(string(id)) AS _id", "'Ann' AS name"
    )
    with warehouse.run("list couriers") as run:
        (folder,) = run.append(STG_COURIERS, couriers_df.coalesce(1)).folders
    assert warehouse.folder.size(folder) < 0.7 * 32 * 20_000


def test_ridge_iterations_do_not_shuffle_courier_address_pairs(spark):
    ratings_df = spark.range(20_000).selectExpr(
        "pmod(hash(id), 40) AS courier",
        "string(id DIV 4) AS address",
        "hash(-id) % 5 AS rate",
    )
    pair_count = ratings_df.select("courier", "address").distinct().count()
    with measured(spark) as metrics:
        effects_df, _ = fit_crossed_effects(
            ratings_df, "courier", "address", "rate", 5.0, 1e-6
        )
    assert effects_df.count() == 40
    assert metrics.shuffled < 4 * pair_count


def test_incremental_load_aggregates_orders_once(spark, tables, warehouse):
    input_tables = open_tables(
        spark, tables(stg_deliveries=LARGE_DELIVERIES, stg_couriers=[ANN])
    )
    current_df = input_tables.read(STG_DELIVERIES)
    with warehouse.run("orders") as run:
        run.append(STG_COURIERS, input_tables.read(STG_COURIERS))
        dimensions.load_couriers(run)
        dimensions.load_timestamps(run, current_df, DEFAULT_POLICY)
        timestamp_ids = dimensions.get_timestamp_ids(run)
        with measured(spark) as metrics:
            write_result = dimensions.load_orders(
                run, current_df, timestamp_ids, DEFAULT_POLICY, few=True
            )
    assert write_result.row_count == 500
    assert metrics.shuffled < 4.5 * 500
