"""Replay quarantined delivery records once the source's field renames are known."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from wagewheel.operators.grouping import union_by_name, summarize
from wagewheel.operators.joins import semi_join
from wagewheel.plans.staging import FEED_QUARANTINE, stage_feeds
from wagewheel.schema import API_RESPONSES, DELIVERY_FIELDS, STG_DELIVERIES, Table
from wagewheel.session import checkpoint
from wagewheel.sources.feeds import IS_VALID, decode
from wagewheel.sources.warehouse import Run, open_tables, output_warehouse

# Maps field name variants seen in the delivery feed to their canonical names.
KNOWN_RENAMES = MappingProxyType({"courierId": "courier_id", "ORDER_ID": "order_id"})
RECOVERED_RECORDS = Table(
    "stg",
    "recovered_records",
    {"response_id": "bigint", "record_pos": "int"},
    key=FEED_QUARANTINE.key,
)


def replay_quarantine(run: Run, renames: Mapping[str, str]) -> DataFrame:
    """Stage quarantined delivery records that are valid after ``renames``, ignoring the watermark.

    Each distinct record that isn't staged yet is appended once, using its earliest occurrence.
    Returns the appended rows with that occurrence's ``response_id`` and ``record_pos``. Nothing is
    deleted from quarantine; ``recovered_records`` tracks which records have been resolved.
    """
    quarantined = run.read(FEED_QUARANTINE).filter(
        "feed = 'deliveries' AND record_pos >= 0"
    )
    quarantined = quarantined.join(
        run.read(RECOVERED_RECORDS), list(RECOVERED_RECORDS.key), "left_anti"
    )
    # Decode each record as a single-record page, using its position in the feed as the page id.
    pages = quarantined.selectExpr(
        "struct(run_ts AS loaded_at, response_id, record_pos) AS response_id",
        *("feed", "run_ts", "200 AS http_status", "'[' || content || ']' AS body"),
    )
    valid = decode(pages, "deliveries", renames=renames).filter(IS_VALID)
    recovered = checkpoint(valid.selectExpr("response_id AS origin", *DELIVERY_FIELDS))
    staged = semi_join(run.read(STG_DELIVERIES), recovered, "delivery_id")
    versions = summarize(
        union_by_name(recovered, staged),
        DELIVERY_FIELDS,
        "min(origin) AS origin",
        "count(loaded_at) AS staged_rows",
    )
    new_rows = versions.filter("staged_rows = 0").select(*DELIVERY_FIELDS, "origin.*")
    run.append(RECOVERED_RECORDS, recovered.select("origin.*"))
    appended = run.append(STG_DELIVERIES, new_rows).read()
    version_expr = f"struct({', '.join(DELIVERY_FIELDS)}) AS version"
    origins = new_rows.selectExpr(*RECOVERED_RECORDS.key, version_expr)
    return origins.join(appended.selectExpr("*", version_expr), "version").drop(
        "version"
    )


def quarantined_deliveries_replay(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    renames: Mapping[str, str] = KNOWN_RENAMES,
) -> DataFrame:
    """Stage the delivery feed, then replay records with renamed fields; return those appended."""
    with output_warehouse(spark, root, copy_of=source).run("replay quarantine") as run:
        stage_feeds(run, open_tables(spark, source).read(API_RESPONSES), "deliveries")
        return replay_quarantine(run, renames)
