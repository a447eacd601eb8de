"""Streaming tests for failure recovery, replay and out-of-order input."""

import random
import shutil
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    NOON,
    assert_same_rows,
    make_delivery,
    read_rows,
    responses,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
    write_rows,
)
from wagewheel.cli import main
from wagewheel.plans.sql import REBUILT_LEDGER
from wagewheel.schema import API_RESPONSES, DM_COURIER, STG_COURIERS, STG_DELIVERIES
from wagewheel.sources.warehouse import Run, output_warehouse
from wagewheel.streaming import activity, ingest, ledger, sql
from wagewheel.streaming.runner import process_available, read_landing_stream, replay

HOUR = timedelta(hours=1)
ALL_COURIERS = (
    f"({sql.FIRST_LISTED_COURIERS}) UNION ALL SELECT * EXCLUDE (id) FROM dm_courier"
)
# Maps each stream writer to its input table, output table and SQL for the expected output.
STREAMS = {
    ingest.staging_writer: (API_RESPONSES, STG_DELIVERIES, sql.STAGED_RECORDS),
    ingest.courier_writer: (API_RESPONSES, DM_COURIER, ALL_COURIERS),
    ingest.versions_writer: (
        STG_DELIVERIES,
        ingest.DELIVERY_VERSIONS,
        sql.DISTINCT_DELIVERY_VERSIONS,
    ),
    ledger.ledger_writer: (STG_DELIVERIES, ledger.LIVE_LEDGER, REBUILT_LEDGER),
    activity.hourly_writer: (
        STG_DELIVERIES,
        activity.HOURLY_ACTIVITY,
        sql.HOURLY_ACTIVITY,
    ),
    activity.shift_writer: (STG_DELIVERIES, activity.COURIER_SHIFTS, sql.SHIFTS),
}
REPLAYS = (
    ingest.stream_responses_to_staging,
    ingest.stream_courier_dimension,
    ingest.stream_drop_resent,
    ledger.stream_courier_ledger,
    activity.stream_hourly_activity,
    activity.stream_courier_shifts,
)


class StreamHarness:
    """Writes one input file per batch and restarts the stream on each call to `send`."""

    def __init__(self, spark, folder, source, writer):
        self.spark = spark
        self.folder = folder
        self.writer = writer
        self.input, self.output, _ = STREAMS[writer]
        self.warehouse = output_warehouse(
            spark, copy_of=source, only=[STG_COURIERS, DM_COURIER]
        )

    def send(self, *batches):
        for rows in batches:
            write_rows(
                self.folder / f"{len([*self.folder.iterdir()])}.parquet",
                self.input,
                rows,
            )
        stream_df = read_landing_stream(self.spark, self.input, str(self.folder), 1)
        process_available(self.writer(stream_df, self.warehouse))
        return self.warehouse.published().read(self.output)


@pytest.mark.parametrize("writer", STREAMS)
def test_output_is_exactly_once_with_failures_before_and_after_publish(
    spark, odd, tmp_path, monkeypatch, writer
):
    harness = StreamHarness(spark, tmp_path, odd, writer)
    rows = read_rows(odd, harness.input.name)
    random.Random(2).shuffle(rows)
    first_batch_output = collect_sorted_tuples(harness.send(rows[0::3]))
    original_publish = Run.publish

    def inject_failure(run):
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(Run, "publish", inject_failure)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        harness.send(rows[1::3])
    assert (
        collect_sorted_tuples(harness.warehouse.published().read(harness.output))
        == first_batch_output
    )

    monkeypatch.setattr(
        Run, "publish", lambda run: inject_failure(original_publish(run))
    )
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        harness.send()

    monkeypatch.undo()
    final_df = harness.send([], rows[2::3])
    assert_same_rows(
        collect_dicts(final_df.drop("id")), run_sql(odd, STREAMS[writer][2])
    )


def test_revision_moves_order_and_deletes_empty_ledger_row(spark, tables, tmp_path):
    source = tables(stg_couriers=[("ann", "Ann"), ("bob", "Bob")])
    harness = StreamHarness(spark, tmp_path, source, ledger.ledger_writer)
    march = NOON.replace(month=3)
    june = NOON.replace(month=6)
    harness.send([make_delivery(1), make_delivery(2, order_ts=march)])
    march_files = (
        harness.warehouse.published().read(ledger.LIVE_LEDGER, ["2023-03"]).inputFiles()
    )

    revised_df = harness.send(
        [make_delivery(1, order_id="other", courier_id="bob", order_ts=june)]
    )
    snapshot = harness.warehouse.published()
    assert collect_sorted_tuples(revised_df, "object_id", "settlement_month") == [
        ("ann", 3),
        ("bob", 6),
    ]
    assert collect_sorted_tuples(ledger.get_current_facts(snapshot), "order_id") == [
        ("order-2",),
        ("other",),
    ]
    assert snapshot.read(ledger.LIVE_LEDGER, ["2023-03"]).inputFiles() == march_files

    final_df = harness.send(
        [make_delivery(2, order_ts=march, delivery_ts=june, rate=None)]
    )
    assert collect_sorted_tuples(final_df, "object_id") == [("bob",)]
    assert collect_sorted_tuples(
        harness.warehouse.published().quarantine(), "reason"
    ) == [("no_rating",)]


def test_ledger_stream_includes_rows_staged_before_start(spark, tables, tmp_path):
    source = tables(stg_couriers=[("ann", "Ann")], stg_deliveries=[make_delivery(1)])
    harness = StreamHarness(spark, tmp_path, source, ledger.ledger_writer)
    harness.warehouse = output_warehouse(spark, copy_of=source)
    assert collect_sorted_tuples(
        harness.send([make_delivery(2)], [make_delivery(3)]), "orders_count"
    ) == [(3,)]


def test_stream_resumes_after_maintenance_and_preserves_quarantine(
    spark, tables, tmp_path
):
    harness = StreamHarness(
        spark, tmp_path, tables(stg_couriers=[("ann", "Ann")]), ledger.ledger_writer
    )
    harness.send(
        [make_delivery(1), make_delivery(2, sum=-1)],
        [make_delivery(3), make_delivery(4, courier_id="nobody")],
    )
    rejected = collect_sorted_tuples(harness.warehouse.published().quarantine())
    assert main(["tidy", harness.warehouse.folder.root]) == 0

    compacted = harness.warehouse.published()
    assert (len(rejected), len(compacted.state.quarantine)) == (2, 1)
    assert collect_sorted_tuples(compacted.quarantine()) == rejected
    revised_df = harness.send([make_delivery(1, sum=5000)])
    assert collect_sorted_tuples(revised_df, "orders_count", "orders_total_sum") == [
        (2, 6000)
    ]


def test_late_row_merges_two_shifts_across_month_boundary(spark, empty, tmp_path):
    harness = StreamHarness(spark, tmp_path, empty, activity.shift_writer)
    midnight = NOON.replace(month=6, day=1, hour=0)

    def make_event(delivery_id, offset_hours):
        return make_delivery(delivery_id, delivery_ts=midnight + offset_hours * HOUR)

    assert (
        harness.send(
            [
                make_event("a", -2),
                make_event("b", 0),
                make_event("a", 4),
                make_event("c", 6.001),
            ]
        ).count()
        == 3
    )
    assert sorted(
        harness.send([make_event("late", 2)]).drop("courier_id").collect()
    ) == [
        (midnight - 2 * HOUR, midnight + 4 * HOUR, 3),
        (midnight + 6.001 * HOUR, midnight + 6.001 * HOUR, 1),
    ]


def test_earlier_page_updates_name_and_preserves_surrogate_key(spark, tables, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        tables(dm_courier=[(5, "old", "Stored")]),
        ingest.courier_writer,
    )

    def make_page(offset_hours, name):
        records = [{"_id": courier, "name": name} for courier in ("old", "new")]
        return responses(("couriers", NOON + offset_hours * HOUR, records))

    new_id = harness.send(make_page(1, "Middle")).filter("object_id = 'new'").first().id
    final_df = harness.send(make_page(0, "Zuerst"), make_page(2, "Afterwards"))
    assert sorted(final_df.collect()) == [
        (5, "old", "Stored"),
        (new_id, "new", "Zuerst"),
    ]


def test_replay_is_idempotent(spark, odd, root):
    first_output = collect_sorted_tuples(
        ingest.stream_responses_to_staging(spark, odd, root)
    )
    assert (
        collect_sorted_tuples(ingest.stream_responses_to_staging(spark, odd, root))
        == first_output
    )


@pytest.mark.parametrize(("writer", "job"), list(zip(STREAMS, REPLAYS)))
def test_incremental_replay_matches_full_replay(
    spark, odd, tmp_path, root, writer, job
):
    table, _, statement = STREAMS[writer]
    source = tmp_path / "source"
    shutil.copytree(odd, source, ignore=shutil.ignore_patterns(f"{table.name}.parquet"))
    (input_dir := source / f"{table.name}.parquet").mkdir()
    for file_indices in ([0], [1], [2, 3]):
        for index in file_indices:
            write_rows(
                input_dir / f"{index}.parquet",
                table,
                read_rows(odd, table.name)[index::4],
            )
        final_df = job(spark, str(source), root, batches=2)
    expected_sql = sql.FIRST_LISTED_COURIERS if statement is ALL_COURIERS else statement
    assert_same_rows(collect_dicts(final_df.drop("id")), run_sql(odd, expected_sql))


def test_replay_of_rewritten_file_processes_only_new_rows(spark, tables, root):
    source = tables()
    for rows in (
        [],
        [make_delivery(1)],
        [make_delivery(2), make_delivery(1), make_delivery(1)],
    ):
        write_rows(f"{source}/stg_deliveries.parquet", STG_DELIVERIES, rows)
        hourly_df = activity.stream_hourly_activity(spark, source, root, batches=1)
    assert collect_sorted_tuples(hourly_df, "row_count", "delivery_count") == [(3, 2)]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_splits_full_table_into_micro_batches(
    spark, odd, tmp_path, warehouse, files
):
    staged_df = spark.read.parquet(f"{odd}/stg_deliveries.parquet")
    staged_df.repartition(files).write.parquet(str(tmp_path / "stg_deliveries.parquet"))
    batch_sizes = []
    stream_df = replay(str(tmp_path), STG_DELIVERIES, warehouse, batches=3)
    process_available(
        stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
    )
    assert (len(batch_sizes), sum(batch_sizes)) == (3, staged_df.count())
