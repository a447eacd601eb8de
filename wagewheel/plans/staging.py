"""Load landed API responses into the staging layer.

Restaurants and couriers arrive as full snapshots; deliveries are loaded incrementally. Failed
responses and invalid records are quarantined so outages and schema drift can't corrupt staging.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from wagewheel.functions.times import time_literal
from wagewheel.operators.deliveries import RECENCY_COLUMNS, find_unstaged_records
from wagewheel.operators.grouping import max_row_per_key, union_by_name, summarize
from wagewheel.operators.joins import prefilter_by_keys
from wagewheel.policy import DEFAULT_POLICY, Policy
from wagewheel.schema import (
    API_RESPONSES,
    STG_COURIERS,
    STG_DELIVERIES,
    STG_RESTAURANTS,
    TEXT,
    TIME,
    Table,
)
from wagewheel.session import checkpoint, run_concurrently
from wagewheel.sources.feeds import (
    FEEDS,
    decode,
    summarize_run_health,
    select_valid_records,
)
from wagewheel.sources.warehouse import (
    LoadResult,
    Run,
    Tables,
    open_tables,
    output_warehouse,
)

log = logging.getLogger(__name__)

FEED_TABLES = {
    "restaurants": STG_RESTAURANTS,
    "couriers": STG_COURIERS,
    "deliveries": STG_DELIVERIES,
}
STAGED_RUNS = Table(
    "stg",
    "staged_runs",
    {"feed": TEXT, "run_ts": TIME, "checksum": "bigint", "status": TEXT},
    key=("feed", "run_ts", "checksum"),
)
FEED_QUARANTINE = Table(
    "stg",
    "feed_quarantine",
    {
        "response_id": "bigint",
        "record_pos": "int",
        "feed": TEXT,
        "reason": TEXT,
        "field": TEXT,
        "run_ts": TIME,
        "content": TEXT,
    },
    key=("response_id", "record_pos"),
    optional=("field", "content"),
)
DELIVERIES_CURRENT = Table(
    "stg",
    "deliveries_current",
    {**STG_DELIVERIES.columns, "staged_rows": "bigint"},
    key=("delivery_id",),
    optional=("rate",),
)


def get_watermark(tables: Tables, policy: Policy = DEFAULT_POLICY) -> datetime:
    """Return the latest staged delivery time truncated to seconds, or ``feed_start`` if none."""
    latest_ts = _read_latest_month(tables).selectExpr("max(delivery_ts)").first()[0]
    return latest_ts.replace(microsecond=0) if latest_ts else policy.feed_start


def quarantine_rejects(run: Run, decoded: DataFrame) -> LoadResult:
    """Idempotently quarantine failed responses and invalid records with their reason and content."""
    rejects = decoded.filter("reason IS NOT NULL")
    existing = prefilter_by_keys(run.read(FEED_QUARANTINE), rejects, "response_id")
    result = run.append(
        FEED_QUARANTINE, rejects.join(existing, list(FEED_QUARANTINE.key), "left_anti")
    )
    if run.strict and result.row_count:
        counts = sorted(
            summarize(result.read(), ["feed", "reason"], "count(*)").collect()
        )
        for feed, reason_counts in groupby(counts, itemgetter(0)):
            run.offended(
                FEED_TABLES[feed], {reason: count for _, reason, count in reason_counts}
            )
    return result


def read_all_quarantined(tables: Tables, since: Tables | None = None) -> DataFrame:
    """Union ``Tables.quarantine`` with the feed rejects, each labeled with its staging table."""
    previous_folders = since.folders(FEED_QUARANTINE) if since else ()
    folders = set(tables.folders(FEED_QUARANTINE)).difference(previous_folders)
    rejects = tables.read_folders(FEED_QUARANTINE.schema, folders).selectExpr(
        "CAST(run_ts AS string) AS run",
        "'stg_' || feed AS table_name",
        "reason",
        "content",
    )
    return union_by_name(tables.quarantine(since), rejects)


def list_landed_runs(run: Run, responses: DataFrame, policy: Policy) -> list[Row]:
    """List each feed's runs with a ``checksum`` of their responses and, once staged, a ``status``.

    A late-arriving page changes its run's checksum, so that run is reprocessed. Response bodies
    are not read.
    """
    checksum_expr = (
        f"bit_xor(xxhash64(response_id, {time_literal(policy.feed_start)})) AS checksum"
    )
    landed = summarize(responses, ["feed", "run_ts"], checksum_expr)
    return landed.join(run.read(STAGED_RUNS), list(STAGED_RUNS.key), "left").collect()


def refresh_snapshot(
    run: Run, feed: str, landed: list[Row], records_of: Callable[[Row], DataFrame]
) -> LoadResult | None:
    """Overwrite a snapshot table with the feed's latest usable run, unless it is already loaded.

    If there is no usable run, the table is left unchanged.
    """
    usable_runs = [row for row in landed if (row.feed, row.status) == (feed, "usable")]
    if not usable_runs:
        log.info(
            "%s: no complete snapshot of %s, keeping the staged one", run.label, feed
        )
        return None
    latest_run = max(usable_runs, key=lambda row: row.run_ts)
    progress_key = f"snapshot of {feed}"
    version = f"{latest_run.run_ts} {latest_run.checksum}"
    if run.state.progress.get(progress_key) == version:
        return None
    run.state.progress[progress_key] = version
    records = select_valid_records(records_of(latest_run), feed)
    return run.replace(FEED_TABLES[feed], records.hint("rebalance"))


def append_deliveries(
    run: Run, decoded: DataFrame, policy: Policy = DEFAULT_POLICY
) -> LoadResult:
    """Append delivery records at or after the watermark that are not yet staged.

    The bound is inclusive, so a record at the watermark isn't lost. Only staged rows at or after
    the watermark can match an incoming record, so older history isn't scanned.
    """
    watermark = get_watermark(run, policy)
    run.state.watermark = watermark.isoformat(" ")
    watermark_filter = f"delivery_ts >= {time_literal(watermark)}"
    new_records = find_unstaged_records(
        select_valid_records(decoded, "deliveries").filter(watermark_filter),
        _read_latest_month(run).filter(watermark_filter),
    )
    return run.append(
        STG_DELIVERIES, new_records.withColumnRenamed("first_run_ts", "loaded_at")
    )


def stage_feeds(
    run: Run, responses: DataFrame, *feeds: str, policy: Policy = DEFAULT_POLICY
) -> dict[str, LoadResult | None]:
    """Load the staging tables for the given feeds (default: all). Skipped feeds map to ``None``.

    Only runs with unprocessed responses are decoded, and each is decoded once.
    """
    feeds = feeds or tuple(FEEDS)
    landed = list_landed_runs(run, responses.filter(col("feed").isin(*feeds)), policy)
    pending_runs = [row for row in landed if row.status is None]
    if not pending_runs:
        return dict.fromkeys(feeds)
    decoded = checkpoint(decode(_filter_by_runs(responses, pending_runs), *feeds))

    def get_run_records(feed_run: Row) -> DataFrame:
        """Return a run's decoded records.

        An older run is decoded again when a late-arriving failure invalidates the run after it.
        """
        if feed_run in landed:
            return decode(_filter_by_runs(responses, [feed_run]), feed_run.feed)
        return _filter_by_runs(decoded, [feed_run])

    def refresh_snapshots() -> dict[str, LoadResult | None]:
        runs_with_status = _with_status(pending_runs, decoded)
        snapshot_feeds = [feed for feed in feeds if feed != "deliveries"]
        refresh = partial(
            refresh_snapshot,
            run,
            landed=landed + runs_with_status,
            records_of=get_run_records,
        )
        tasks = [
            *(partial(refresh, feed) for feed in snapshot_feeds),
            partial(_record_staged_runs, run, runs_with_status),
        ]
        return dict(zip(snapshot_feeds, run_concurrently(run.spark, *tasks)))

    def append_increment() -> dict[str, LoadResult]:
        if "deliveries" not in feeds:
            return {}
        return {"deliveries": append_deliveries(run, decoded, policy)}

    snapshot_results, incremental_results, _ = run_concurrently(
        run.spark,
        refresh_snapshots,
        append_increment,
        partial(quarantine_rejects, run, decoded),
    )
    return snapshot_results | incremental_results


def stg_restaurants_refresh(
    spark: SparkSession, source: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Refresh the staged restaurants from the latest complete snapshot and return them."""
    return _refresh_snapshot(spark, source, root, strict, "restaurants")


def stg_couriers_refresh(
    spark: SparkSession, source: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Refresh the staged couriers from the latest run with no failed pages and return them."""
    return _refresh_snapshot(spark, source, root, strict, "couriers")


def stg_deliveries_append(
    spark: SparkSession, source: str, root: str | None = None, strict: bool = False
) -> DataFrame:
    """Incrementally load the delivery feed into staging and return the appended rows."""
    responses = open_tables(spark, source).read(API_RESPONSES)
    with output_warehouse(spark, root, copy_of=source).run(
        "stage deliveries", strict
    ) as run:
        result = stage_feeds(run, responses, "deliveries")["deliveries"]
        return run.read_folders(STG_DELIVERIES.schema, result.folders if result else [])


def delivery_records_decode(spark: SparkSession, source: str) -> DataFrame:
    """Return all valid records in the landed delivery pages as typed rows, including duplicates."""
    responses = open_tables(spark, source).read(API_RESPONSES)
    return select_valid_records(decode(responses, "deliveries"), "deliveries")


def feed_quarantine(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Quarantine and return all failed responses (``record_pos`` -1) and invalid records."""
    with output_warehouse(spark, root).run("quarantine feeds") as run:
        quarantine_rejects(run, decode(open_tables(spark, source).read(API_RESPONSES)))
        return run.read(FEED_QUARANTINE).drop("run_ts", "content")


def deliveries_current(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Materialize the latest record for each delivery, along with its staged row count."""
    staged = open_tables(spark, source).read(STG_DELIVERIES)
    latest_records = max_row_per_key(
        staged, "delivery_id", RECENCY_COLUMNS, "count(*) AS staged_rows"
    )
    with output_warehouse(spark, root).run("current deliveries") as run:
        return run.replace(DELIVERIES_CURRENT, latest_records).read()


def _read_latest_month(tables: Tables) -> DataFrame:
    partitions = tables.parts(STG_DELIVERIES)
    return tables.read(STG_DELIVERIES, partitions[-1:] if partitions else None)


def _filter_by_runs(rows: DataFrame, runs: list[Row]) -> DataFrame:
    def build_predicate(feed: str) -> str:
        timestamps = ", ".join(
            time_literal(row.run_ts) for row in runs if row.feed == feed
        )
        return f"feed = '{feed}' AND run_ts IN ({timestamps})"

    return rows.filter(
        " OR ".join(map(build_predicate, sorted({row.feed for row in runs})))
    )


def _with_status(runs: list[Row], decoded: DataFrame) -> list[Row]:
    statuses = {
        (row.feed, row.run_ts): row.status
        for row in summarize_run_health(decoded).collect()
    }
    return [
        Row(**row.asDict() | {"status": statuses[row.feed, row.run_ts]}) for row in runs
    ]


def _record_staged_runs(run: Run, staged: list[Row]) -> None:
    arrow_table = pa.Table.from_pylist([row.asDict() for row in staged])
    run.append(
        STAGED_RUNS,
        run.spark.createDataFrame(arrow_table, STAGED_RUNS.schema).coalesce(1),
    )


def _refresh_snapshot(
    spark: SparkSession, source: str, root: str | None, strict: bool, feed: str
) -> DataFrame:
    with output_warehouse(spark, root, copy_of=source).run(
        f"stage {feed}", strict
    ) as run:
        stage_feeds(run, open_tables(spark, source).read(API_RESPONSES), feed)
        return run.read(FEED_TABLES[feed])
