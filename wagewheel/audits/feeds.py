"""Audits of raw API responses: outages, schema drift, name changes and late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewheel.functions.json_values import json_type
from wagewheel.functions.times import time_literal
from wagewheel.operators.deliveries import find_unstaged_records
from wagewheel.operators.grouping import summarize
from wagewheel.operators.joins import KeySet, lookup_join
from wagewheel.plans.staging import get_watermark
from wagewheel.policy import DEFAULT_POLICY, Policy
from wagewheel.schema import API_RESPONSES, STG_DELIVERIES, TEXT, TIME, Table
from wagewheel.session import checkpoint
from wagewheel.sources.feeds import (
    FEEDS,
    decode,
    summarize_run_health,
    split_records,
    select_valid_records,
)
from wagewheel.sources.warehouse import open_tables, output_warehouse

VALIDITY_COLUMNS = {"valid_from": TIME, "valid_to": TIME}
COURIER_NAME_HISTORY = Table(
    "dds",
    "courier_name_history",
    {"object_id": TEXT, **VALIDITY_COLUMNS, "courier_name": TEXT},
    key=("object_id", "valid_from"),
    optional=("valid_to",),
)
RESTAURANT_NAME_HISTORY = Table(
    "dds",
    "restaurant_name_history",
    {"restaurant_id": TEXT, **VALIDITY_COLUMNS, "restaurant_name": TEXT},
    key=("restaurant_id", "valid_from"),
    optional=("valid_to",),
)


def feed_run_health(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each feed run can be published, and the latest usable run as of that run."""
    health_df = summarize_run_health(
        decode(open_tables(spark, source).read(API_RESPONSES))
    )
    return health_df.selectExpr(
        "*",
        """max(IF(status = 'usable', run_ts, NULL)) OVER (PARTITION BY feed ORDER BY run_ts)
           AS last_usable_run_ts""",
    )


def feed_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Return the record count and first and last run per feed, top-level field and JSON type."""
    records_df = split_records(open_tables(spark, source).read(API_RESPONSES), *FEEDS)
    field_stats_df = summarize(
        records_df.selectExpr("feed", "run_ts", "explode(fields) AS (field, value)"),
        ["feed", "field", f"{json_type('value')} AS json_type"],
        "count(*) AS record_count",
        "min(run_ts) AS first_run_ts",
        "max(run_ts) AS last_run_ts",
    )
    when_clauses = " ".join(
        f"WHEN '{feed}' THEN field IN {(*fields,)}" for feed, fields in FEEDS.items()
    )
    return field_stats_df.selectExpr(
        "*", f"CASE feed {when_clauses} END AS is_expected"
    )


def deliveries_missed_by_watermark(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return deliveries and revisions older than the watermark that are missing from staging."""
    tables = open_tables(spark, source)
    records_df = select_valid_records(
        decode(tables.read(API_RESPONSES), "deliveries"), "deliveries"
    )
    late_df = checkpoint(
        records_df.filter(
            f"delivery_ts < {time_literal(get_watermark(tables, policy))}"
        )
    )
    staged_df = KeySet(late_df, "delivery_id").pick(tables.read(STG_DELIVERIES))
    staged_ids_df = staged_df.selectExpr("delivery_id", "'revision' AS kind").distinct()
    missed_df = lookup_join(
        find_unstaged_records(late_df, staged_df), staged_ids_df, "delivery_id"
    )
    return missed_df.fillna({"kind": "new_delivery"})


def build_name_history(responses_df: DataFrame, feed: str) -> DataFrame:
    """Build the SCD Type 2 name history of a snapshot feed.

    Each row covers consecutive usable runs in which an ``_id`` had the same ``name``.
    ``valid_to`` is the first usable run after that interval. Both windows hold one row per run,
    so their size depends on the number of runs rather than the snapshot size.
    """
    decoded_df = checkpoint(decode(responses_df, feed).drop("field", "content"))
    run_window = "OVER (PARTITION BY feed ORDER BY run_ts)"
    usable_runs_df = summarize_run_health(decoded_df).filter("status = 'usable'")
    runs_df = usable_runs_df.selectExpr(
        "run_ts",
        f"row_number() {run_window} AS run_no",
        f"lead(run_ts) {run_window} AS next",
    )
    names_df = summarize(
        select_valid_records(decoded_df, feed), ["_id", "run_ts"], "min(name) AS name"
    )
    islands_df = lookup_join(names_df, runs_df, "run_ts", how="inner").selectExpr(
        "*",
        "run_no - row_number() OVER (PARTITION BY _id, name ORDER BY run_no) AS stretch",
    )
    return summarize(
        islands_df,
        ["_id", "name", "stretch"],
        "min(run_ts) AS valid_from",
        "max_by(next, run_no) AS valid_to",
    ).select("_id", *VALIDITY_COLUMNS, "name")


def courier_name_history(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Write and return each courier's names with their validity intervals."""
    return _write_name_history(spark, source, root, "couriers", COURIER_NAME_HISTORY)


def restaurant_name_history(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Write and return each restaurant's names with their validity intervals."""
    return _write_name_history(
        spark, source, root, "restaurants", RESTAURANT_NAME_HISTORY
    )


def _write_name_history(
    spark: SparkSession, source: str, root: str | None, feed: str, table: Table
) -> DataFrame:
    history_df = build_name_history(
        open_tables(spark, source).read(API_RESPONSES), feed
    )
    with output_warehouse(spark, root).run(f"history of {feed}") as run:
        return run.replace(table, history_df.toDF(*table.columns)).read()
