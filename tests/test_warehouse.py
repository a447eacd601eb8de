"""Tests for warehouse publishing, single-writer locking, initialization and maintenance."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import NOON, make_delivery, collect_sorted_tuples, write_tables
from wagewheel.plans import upkeep
from wagewheel.schema import DM_COURIER, STG_COURIERS, STG_DELIVERIES, WAREHOUSE_TABLES
from wagewheel.sources import publications
from wagewheel.sources.publications import WarehouseBusy, publish_next
from wagewheel.sources.warehouse import (
    Increment,
    Warehouse,
    open_tables,
    output_warehouse,
)


def courier(spark, name):
    return spark.sql(f"SELECT '{name}' AS _id, '{name}' AS name")


def names(df):
    return [name for (name,) in collect_sorted_tuples(df, "name")]


def test_writes_are_visible_only_after_publish(spark, warehouse):
    with warehouse.run("first") as run:
        run.append(STG_COURIERS, courier(spark, "old"))
    snapshot_df = warehouse.published().read(STG_COURIERS)
    with pytest.raises(KeyboardInterrupt), warehouse.run("stopped") as run:
        run.replace(STG_COURIERS, courier(spark, "lost"))
        assert names(run.read(STG_COURIERS)) == ["lost"]
        raise KeyboardInterrupt
    assert names(warehouse.published().read(STG_COURIERS)) == ["old"]

    with warehouse.run("second") as run:
        run.replace(STG_COURIERS, courier(spark, "new"))
    assert names(warehouse.published().read(STG_COURIERS)) == ["new"]
    assert names(snapshot_df) == ["old"]
    assert collect_sorted_tuples(warehouse.load_log(), "run", "row_count") == [
        ("first", 1),
        ("second", 1),
    ]


def test_concurrent_writer_is_rejected(spark, warehouse, root):
    with warehouse.run("first"), pytest.raises(WarehouseBusy), Warehouse(
        spark, root
    ).run("second"):
        pytest.fail("two runs were writing")


def test_waiting_writer_starts_from_latest_published_snapshot(spark, warehouse):
    def run_second_writer():
        with warehouse.run("second", wait=True) as run:
            run.append(STG_COURIERS, courier(spark, "b"))

    with ThreadPoolExecutor() as pool, warehouse.run("first") as run:
        future = pool.submit(run_second_writer)
        run.append(STG_COURIERS, courier(spark, "a"))
    future.result()
    assert names(warehouse.published().read(STG_COURIERS)) == ["a", "b"]


def test_stale_lock_expires_and_its_writer_cannot_publish(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(publications, "SILENCE_SECONDS", 0.5)
    stale_state = warehouse.published().state
    stale_state.writer = "writers/killed"
    warehouse.folder.write(stale_state.writer, "")
    publish_next(warehouse.folder, stale_state)

    with warehouse.run("restart") as run:
        run.append(STG_COURIERS, courier(spark, "kept"))
    with pytest.raises(WarehouseBusy):
        publish_next(warehouse.folder, stale_state)
    assert names(warehouse.published().read(STG_COURIERS)) == ["kept"]


def test_partition_overwrite_preserves_other_months(spark, tables):
    staged = [
        make_delivery(n, order_ts=NOON + timedelta(days=31 * n)) for n in range(3)
    ]
    source = tables(stg_deliveries=staged)
    original_files = {path: path.read_bytes() for path in Path(source).iterdir()}
    with output_warehouse(spark, copy_of=source).run("replace") as run:
        may_df = run.read(STG_DELIVERIES, ["2023-05"])
        run.replace(STG_DELIVERIES, may_df.replace(5, 1, "rate"), ["2023-05"])
        july_files = run.read(STG_DELIVERIES, ["2023-07"]).inputFiles()
        run.replace(STG_DELIVERIES, may_df.limit(0), ["2023-06"])

    assert collect_sorted_tuples(run.read(STG_DELIVERIES), "delivery_id", "rate") == [
        ("0", 1),
        ("2", 5),
    ]
    assert run.read(STG_DELIVERIES, ["2023-07"]).inputFiles() == july_files
    assert {
        path: path.read_bytes() for path in Path(source).iterdir()
    } == original_files


def test_surrogate_key_of_deleted_row_is_not_reused(spark, tables):
    source = tables(dm_courier=[(1, "a", "A"), (9, "b", "B")])
    with output_warehouse(spark, copy_of=source).run("remove") as run:
        run.replace(DM_COURIER, run.read(DM_COURIER).filter("id = 1"))
        assert run.numbered(DM_COURIER, courier(spark, "c")).first().id == 10


def test_surrogate_keys_are_contiguous_across_partitions(spark, warehouse):
    df = spark.range(500, numPartitions=20).filter("id % 50 < 20").toDF("object_id")
    with warehouse.run("number") as run:
        ids = [row.id for row in run.numbered(DM_COURIER, df).collect()]
    assert sorted(ids) == list(range(1, 201))


def test_many_tasks_write_one_file_per_small_month_partition(spark, sample, warehouse):
    with warehouse.run("write") as run:
        staged_df = open_tables(spark, sample).read(STG_DELIVERIES).repartition(16)
        load = run.append(STG_DELIVERIES, staged_df)
    assert len(load.read().inputFiles()) == len(load.parts) > 1


def test_persistent_warehouse_is_unaffected_by_source_overwrite(spark, tables, root):
    source = tables(dm_courier=[(1, "a", "A"), (2, "b", "B")])
    warehouse = output_warehouse(spark, root, copy_of=source)
    write_tables(source, dm_courier=[(2, "c", "C")])
    assert collect_sorted_tuples(warehouse.published().read(DM_COURIER)) == [
        (1, "a", "A"),
        (2, "b", "B"),
    ]


def test_increment_survives_compaction_but_resets_on_rewrite_or_settings_change(
    spark, warehouse
):
    with warehouse.run("read") as run:
        for name in "ab":
            run.append(STG_COURIERS, courier(spark, name))
        Increment(run, STG_COURIERS, "test", 1).acknowledge()
        run.append(STG_COURIERS, courier(spark, "c"))
        run.compact(STG_COURIERS)

        assert len(run.folders(STG_COURIERS)) == 2
        assert names(Increment(run, STG_COURIERS, "test", 1).rows) == ["c"]
        assert names(Increment(run, STG_COURIERS, "test", 2).rows) == ["a", "b", "c"]
        run.replace(STG_COURIERS, run.read(STG_COURIERS))
        assert names(Increment(run, STG_COURIERS, "test", 1).rows) == ["a", "b", "c"]


def test_init_copies_all_rows_and_overwrites_only_on_reset(spark, odd, empty, root):
    upkeep.warehouse_init(spark, odd, root)
    with pytest.raises(FileExistsError):
        upkeep.warehouse_init(spark, empty, root)
    source_tables = open_tables(spark, odd)
    target_tables = open_tables(spark, root)
    for table in WAREHOUSE_TABLES:
        assert collect_sorted_tuples(
            target_tables.read(table)
        ) == collect_sorted_tuples(source_tables.read(table))
    assert {"stg", "dds", "cdm"} <= set(os.listdir(root))

    summary_df = upkeep.warehouse_init(spark, empty, root, reset=True)
    assert set(collect_sorted_tuples(summary_df, "row_count", "max_id")) == {(0, None)}


def test_init_rejects_schema_mismatch(spark, tables, root):
    source = tables()
    pq.write_table(
        pa.table({"_id": [1], "name": ["a"]}), f"{source}/stg_couriers.parquet"
    )
    with pytest.raises(upkeep.SchemaMismatch, match="stg_couriers"):
        upkeep.warehouse_init(spark, source, root)
    assert not os.path.exists(root)
