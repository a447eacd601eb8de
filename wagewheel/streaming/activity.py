"""Streaming jobs that monitor hourly delivery activity and courier shifts.

Rows can arrive weeks late and must still be counted, which rules out a watermark. State is instead
kept in tables partitioned by month, and each batch reads and rewrites only the affected partitions.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from wagewheel.functions.times import (
    hour_start,
    interval_literal,
    month_label,
    time_bucket_index,
)
from wagewheel.operators.grouping import sum_measures, union_by_name, summarize
from wagewheel.operators.joins import KeySet, lookup_join, semi_join, prefilter_by_keys
from wagewheel.schema import STG_DELIVERIES, TEXT, TIME, Table
from wagewheel.session import checkpoint_with_metrics, run_concurrently
from wagewheel.sources.warehouse import Run, Warehouse, output_warehouse
from wagewheel.streaming.runner import (
    REPLAY_BATCHES,
    process_available,
    build_warehouse_writer,
    replay,
)

LATE_AFTER = timedelta(hours=48)
MAX_SHIFT_GAP = timedelta(hours=2)

HOURLY_COUNTS = dict.fromkeys(
    ("row_count", "delivery_count", "courier_count", "late_count"), "bigint"
)
HOURLY_ACTIVITY = Table(
    "cdm",
    "hourly_activity",
    {"hour_start": TIME, **HOURLY_COUNTS},
    key=("hour_start",),
    part=month_label("hour_start"),
)
# The deliveries and couriers already counted in each hour.
HOURLY_MEMBERS = Table(
    "cdm",
    "hourly_members",
    {"hour_start": TIME, "is_courier": "boolean", "member": TEXT},
    part=month_label("hour_start"),
)
COURIER_SHIFTS = Table(
    "cdm",
    "courier_shifts",
    {
        "courier_id": TEXT,
        "shift_start": TIME,
        "shift_end": TIME,
        "delivery_count": "bigint",
    },
    key=("courier_id", "shift_start"),
    part=month_label("shift_start"),
)
COURIER_EVENTS = Table(
    "cdm",
    "courier_sightings",
    {"courier_id": TEXT, "delivery_ts": TIME, "delivery_id": TEXT},
    part=month_label("delivery_ts"),
)


def count_hours(run: Run, batch: DataFrame, late_after: timedelta = LATE_AFTER) -> None:
    """Merge a batch into the hourly counts, counting each delivery and courier once per hour."""
    events_df = batch.selectExpr("*", f"{hour_start('delivery_ts')} AS hour_start")
    is_late = f"loaded_at - delivery_ts > {interval_literal(late_after)}"
    row_counts_df = summarize(
        events_df,
        ["hour_start"],
        "count(*) AS row_count",
        f"count_if({is_late}) AS late_count",
    )
    members_df = events_df.selectExpr(
        "hour_start",
        "stack(2, false, delivery_id, true, courier_id) AS (is_courier, member)",
    )
    member_keys, (months,) = run_concurrently(
        run.spark,
        partial(KeySet, members_df, *HOURLY_MEMBERS.columns),
        events_df.selectExpr(f"collect_set({HOURLY_ACTIVITY.part})").first,
    )
    new_members_load = run.append(
        HOURLY_MEMBERS, member_keys.missing_from(run.read(HOURLY_MEMBERS, months))
    )
    new_member_counts_df = new_members_load.read().selectExpr(
        "hour_start",
        "int(NOT is_courier) AS delivery_count",
        "int(is_courier) AS courier_count",
    )
    counts_df = union_by_name(
        run.read(HOURLY_ACTIVITY, months), row_counts_df, new_member_counts_df
    )
    run.replace(
        HOURLY_ACTIVITY, sum_measures(counts_df, ["hour_start"], HOURLY_COUNTS), months
    )


def sessionize_spans(spans_df: DataFrame, longest_break: timedelta) -> DataFrame:
    """Sessionize each courier's spans (``since`` to ``until``) into shifts with a start and end.

    A span with a positive ``counted`` is an existing shift. Within a session, ``base`` is the
    existing shift with the most deliveries.
    """
    courier_window = "PARTITION BY courier_id ORDER BY since, until"
    previous_max_end = f"max(until) OVER ({courier_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    continues_shift = f"since - {previous_max_end} <= {interval_literal(longest_break)}"
    shift_window = "OVER (PARTITION BY courier_id, shift_start)"
    return (
        spans_df.selectExpr("*", f"IF({continues_shift}, NULL, since) AS start")
        .selectExpr(
            "* EXCEPT (start)", f"max(start) OVER ({courier_window}) AS shift_start"
        )
        .selectExpr(
            "*",
            f"max(until) {shift_window} AS shift_end",
            f"max(IF(counted > 0, struct(counted, since, until), NULL)) {shift_window} AS base",
        )
    )


def update_shifts(
    run: Run, batch: DataFrame, longest_break: timedelta = MAX_SHIFT_GAP
) -> None:
    """Extend or merge the existing shifts affected by the batch, and insert new ones.

    Events in a time bucket of length ``longest_break`` always belong to the same shift. The batch
    is therefore pre-aggregated into buckets, and only buckets and shifts are sorted, however many
    rows a courier has. Each shift starts from its base's count and adds only new deliveries, from
    the batch and from smaller shifts merged into it, so long shifts are never recounted.
    """
    max_gap = interval_literal(longest_break)
    bucket, first_bucket, last_bucket = (
        time_bucket_index(column, longest_break)
        for column in ("delivery_ts", "since", "until")
    )
    bounds_exprs = "min(delivery_ts) AS since", "max(delivery_ts) AS until"
    min_shift_end = batch.selectExpr(f"min(delivery_ts) - {max_gap}").scalar()
    recent_shifts_df = run.read(COURIER_SHIFTS).filter(
        col("shift_end") >= min_shift_end
    )
    candidate_shifts_df = (
        lookup_join(
            recent_shifts_df,
            summarize(batch, ["courier_id"], *bounds_exprs),
            "courier_id",
            how="inner",
        )
        .filter(f"since - shift_end <= {max_gap} AND shift_start - until <= {max_gap}")
        .select(*COURIER_SHIFTS.columns)
        .toDF("courier_id", "since", "until", "counted")
    )
    buckets_df = summarize(
        batch, ["courier_id", f"{bucket} AS slot"], *bounds_exprs
    ).drop("slot")
    changed_expr = "bool_or(counted IS NULL) OVER (PARTITION BY courier_id, shift_start) AS changed"
    spans_df, metrics = checkpoint_with_metrics(
        sessionize_spans(union_by_name(candidate_shifts_df, buckets_df), longest_break)
        .selectExpr("*", changed_expr)
        .filter("changed"),
        f"collect_set({month_label('since')}) AS starts",
        f"max({month_label('until')}) AS last",
    )
    if not (start_months := list(metrics["starts"])):
        return
    event_months = [
        month
        for month in run.parts(COURIER_EVENTS)
        if min(start_months) <= month <= metrics["last"]
    ]
    existing_events_df = run.read(COURIER_EVENTS, event_months).selectExpr(
        "*", f"{bucket} AS slot"
    )

    shift_key = ("courier_id", "shift_start", "shift_end", "base")
    added_buckets_df = spans_df.filter(
        "struct(counted, since, until) IS DISTINCT FROM base"
    ).selectExpr(
        *shift_key,
        "counted",
        f"explode(sequence({first_bucket}, {last_bucket})) AS slot",
    )
    merged_events_df = semi_join(
        existing_events_df, added_buckets_df.filter("counted > 0"), "courier_id", "slot"
    )
    incoming_df = union_by_name(
        batch.selectExpr("*", f"{bucket} AS slot"), merged_events_df
    )
    incoming_df = lookup_join(
        incoming_df, added_buckets_df.drop("counted").distinct(), "courier_id", "slot"
    )
    incoming_df = incoming_df.select(*shift_key, "delivery_id").distinct()
    delivery_key = ("courier_id", "delivery_id")
    in_base_expr = "coalesce(bool_or(delivery_ts BETWEEN base.since AND base.until), false) AS in_base"
    joined_df = lookup_join(
        incoming_df,
        prefilter_by_keys(existing_events_df, incoming_df, *delivery_key),
        *delivery_key,
    )
    updated_shifts_df = summarize(
        summarize(joined_df, [*shift_key, "delivery_id"], in_base_expr),
        shift_key,
        "coalesce(max(base.counted), 0) + count_if(NOT in_base) AS delivery_count",
    )
    stale_keys_df = spans_df.filter("counted > 0").selectExpr(
        "courier_id", "since AS shift_start"
    )
    unchanged_shifts_df = run.read(COURIER_SHIFTS, start_months).join(
        stale_keys_df, stale_keys_df.columns, "left_anti"
    )
    run_concurrently(
        run.spark,
        partial(run.append, COURIER_EVENTS, batch.distinct()),
        partial(
            run.replace,
            COURIER_SHIFTS,
            union_by_name(unchanged_shifts_df, updated_shifts_df),
            start_months,
        ),
    )


def hourly_writer(
    deliveries: DataFrame, warehouse: Warehouse, late_after: timedelta = LATE_AFTER
) -> DataStreamWriter:
    """Build a writer for hourly row, late-row and exact distinct delivery and courier counts."""
    events_df = deliveries.select(
        "delivery_ts", "loaded_at", "delivery_id", "courier_id"
    )
    return build_warehouse_writer(
        events_df, warehouse, "hours", partial(count_hours, late_after=late_after)
    )


def shift_writer(
    deliveries: DataFrame,
    warehouse: Warehouse,
    longest_break: timedelta = MAX_SHIFT_GAP,
) -> DataStreamWriter:
    """Build a writer for courier shifts, merging two when a late row closes the gap between them."""
    if longest_break <= timedelta(0):
        raise ValueError("the longest break must be positive")
    process_batch = partial(update_shifts, longest_break=longest_break)
    return build_warehouse_writer(
        deliveries.select(*COURIER_EVENTS.columns), warehouse, "shifts", process_batch
    )


def stream_hourly_activity(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    batches: int = REPLAY_BATCHES,
    late_after: timedelta = LATE_AFTER,
) -> DataFrame:
    """Stream the staged deliveries and return the activity per hour of delivery."""
    warehouse = output_warehouse(spark, root)
    stream_df = replay(source, STG_DELIVERIES, warehouse, batches)
    process_available(hourly_writer(stream_df, warehouse, late_after))
    return warehouse.published().read(HOURLY_ACTIVITY)


def stream_courier_shifts(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    batches: int = REPLAY_BATCHES,
    longest_break: timedelta = MAX_SHIFT_GAP,
) -> DataFrame:
    """Stream the staged deliveries and return every courier's working shifts."""
    warehouse = output_warehouse(spark, root)
    stream_df = replay(source, STG_DELIVERIES, warehouse, batches)
    process_available(shift_writer(stream_df, warehouse, longest_break))
    return warehouse.published().read(COURIER_SHIFTS)
