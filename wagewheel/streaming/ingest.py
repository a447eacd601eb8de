"""Streaming ingestion of API pages and delivery rows into staging and the courier dimension."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wagewheel.functions.times import month_label
from wagewheel.operators.grouping import summarize
from wagewheel.operators.joins import KeySet, anti_join
from wagewheel.plans.dimensions import insert
from wagewheel.plans.staging import FEED_QUARANTINE
from wagewheel.schema import (
    API_RESPONSES,
    DELIVERY_FIELDS,
    DM_COURIER,
    STG_DELIVERIES,
    TEXT,
    TIME,
    Table,
)
from wagewheel.session import checkpoint, checkpoint_with_metrics, run_concurrently
from wagewheel.sources.feeds import decode, select_valid_records
from wagewheel.sources.warehouse import Run, Warehouse, open_tables, output_warehouse
from wagewheel.streaming.runner import (
    REPLAY_BATCHES,
    process_available,
    build_warehouse_writer,
    replay,
)

DELIVERY_VERSIONS = Table(
    "stg",
    "delivery_versions",
    DELIVERY_FIELDS,
    optional=("rate",),
    part=month_label("delivery_ts"),
)
# For couriers inserted by the stream, every record that was the earliest known when it arrived.
COURIER_LISTINGS = Table(
    "stg", "courier_listings", {"object_id": TEXT, "run_ts": TIME, "courier_name": TEXT}
)


def staging_writer(responses: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that appends valid delivery records to staging and quarantines the rest.

    Unlike the batch load, it applies no watermark and keeps duplicates sent by the source.
    """

    def process_batch(run: Run, batch: DataFrame) -> None:
        decoded_df = checkpoint(decode(batch, "deliveries"))
        valid_df = select_valid_records(decoded_df, "deliveries").withColumnRenamed(
            "run_ts", "loaded_at"
        )
        run_concurrently(
            run.spark,
            partial(run.append, STG_DELIVERIES, valid_df),
            partial(
                run.append, FEED_QUARANTINE, decoded_df.filter("reason IS NOT NULL")
            ),
        )

    return build_warehouse_writer(
        responses.filter("feed = 'deliveries'"), warehouse, "staging", process_batch
    )


def append_new_versions(run: Run, batch: DataFrame) -> None:
    """Append the batch's distinct rows that are not already stored. Revisions count as new rows.

    Duplicates can arrive arbitrarily late, so no watermark could bound a state store; the table
    itself is the state. Duplicates share a delivery time, so only the batch's months are scanned.
    """
    months = batch.selectExpr(f"collect_set({DELIVERY_VERSIONS.part})").first()[0]
    versions_df = batch.distinct()
    if set(months) & set(run.parts(DELIVERY_VERSIONS)):
        existing_df = run.read(DELIVERY_VERSIONS, months)
        versions_df = versions_df.subtract(
            KeySet(batch, "delivery_id").pick(existing_df)
        )
    run.append(DELIVERY_VERSIONS, versions_df)


def versions_writer(deliveries: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that deduplicates identical delivery rows, keeping the first occurrence."""
    projected_df = deliveries.select(*DELIVERY_FIELDS)
    return build_warehouse_writer(
        projected_df, warehouse, "versions", append_new_versions
    )


def add_listed_couriers(run: Run, responses: DataFrame) -> None:
    """Insert new couriers from the API responses into the dimension, using their earliest name.

    Pages may arrive out of order. For a courier inserted by this function, an earlier record
    updates the name and preserves the ID. Couriers loaded by other means are never updated.
    """
    valid_df = select_valid_records(decode(responses, "couriers"), "couriers")
    batch_earliest_df = summarize(
        valid_df,
        ["_id AS object_id"],
        "min(struct(run_ts, name AS courier_name)) AS listing",
    )
    stored_earliest_df = summarize(
        run.read(COURIER_LISTINGS),
        ["object_id"],
        "min(struct(run_ts, courier_name)) AS earliest",
    )
    dimension_df = run.read(DM_COURIER)
    existing_keys_df = dimension_df.selectExpr("object_id", "true AS stored").distinct()
    changes_df, metrics = checkpoint_with_metrics(
        batch_earliest_df.join(stored_earliest_df, "object_id", "left")
        .join(existing_keys_df, "object_id", "left")
        .filter("stored IS NULL OR listing < earliest")
        .selectExpr(
            *("object_id", "listing.*", "stored IS NULL AS is_new"),
            "listing.courier_name != earliest.courier_name AS is_renamed",
        ),
        "count_if(is_renamed) AS renamed",
    )
    if metrics["renamed"]:
        name_updates_df = changes_df.filter("is_renamed").selectExpr(
            "object_id", "courier_name AS first_name"
        )
        updated_df = dimension_df.join(name_updates_df, "object_id", "left").selectExpr(
            "id", "object_id", "coalesce(first_name, courier_name) AS courier_name"
        )
        run.replace(DM_COURIER, updated_df)
    run_concurrently(
        run.spark,
        partial(insert, run, DM_COURIER, changes_df.filter("is_new")),
        partial(run.append, COURIER_LISTINGS, changes_df),
    )


def courier_writer(responses: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that publishes the courier dimension after each batch of courier pages."""
    pages_df = responses.filter("feed = 'couriers'")
    return build_warehouse_writer(pages_df, warehouse, "couriers", add_listed_couriers)


def stream_responses_to_staging(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the landed delivery pages into an empty staging table and return it."""
    warehouse = output_warehouse(spark, root)
    stream_df = replay(source, API_RESPONSES, warehouse, batches)
    process_available(staging_writer(stream_df, warehouse))
    return warehouse.published().read(STG_DELIVERIES)


def stream_drop_resent(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the staged deliveries and return the deduplicated rows."""
    warehouse = output_warehouse(spark, root)
    stream_df = replay(source, STG_DELIVERIES, warehouse, batches)
    process_available(versions_writer(stream_df, warehouse))
    return warehouse.published().read(DELIVERY_VERSIONS)


def stream_courier_dimension(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the landed courier pages into the dimension and return the inserted rows."""
    warehouse = output_warehouse(spark, root, copy_of=source, only=[DM_COURIER])
    initial_df = open_tables(spark, source).read(DM_COURIER)
    stream_df = replay(source, API_RESPONSES, warehouse, batches)
    process_available(courier_writer(stream_df, warehouse))
    return anti_join(warehouse.published().read(DM_COURIER), initial_df, "id")
