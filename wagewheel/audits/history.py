"""Audits of past loads and revisions, derived from the append-only delivery history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewheel.functions.numbers import round_to_cents
from wagewheel.functions.times import month_start, time_literal, truncate_to_seconds
from wagewheel.operators.deliveries import RECENCY_COLUMNS
from wagewheel.operators.grouping import sum_measures, summarize
from wagewheel.operators.joins import KeySet, lookup_join
from wagewheel.operators.ordering import number_rows
from wagewheel.policy import DEFAULT_POLICY, Policy
from wagewheel.schema import DELIVERY_FIELDS, MONEY_TOTAL, STG_DELIVERIES, TIME, Table
from wagewheel.session import save
from wagewheel.sources.warehouse import open_tables, output_warehouse

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
LOAD_AUDIT = Table(
    "stg",
    "load_audit",
    {
        "loaded_at": TIME,
        "watermark": TIME,
        "row_count": "bigint",
        "delivery_count": "bigint",
        "new_deliveries": "bigint",
        "rows_behind": "bigint",
        "max_time": TIME,
    },
    key=("loaded_at",),
)


def compute_load_watermarks(
    staged_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each load's latest delivery timestamp and the watermark set by earlier loads.

    The window is partitioned by month; each earlier month contributes one pre-aggregated maximum.
    """
    loads_df = summarize(staged_df, ["loaded_at"], "max(delivery_ts) AS max_time")
    loads_df = loads_df.selectExpr("*", f"{month_start('loaded_at')} AS month")
    monthly_max_df = summarize(loads_df, ["month"], "max(max_time) AS max_time")
    prior_months_max = (
        "array_max(filter(months, other -> other.month < month).max_time)"
    )
    same_month_max = f"max(max_time) OVER (PARTITION BY month ORDER BY loaded_at {PRECEDING_ROWS_FRAME})"
    watermark_expr = (
        f"coalesce({truncate_to_seconds('reached')}, {time_literal(policy.feed_start)})"
    )
    return (
        loads_df.withColumn(
            "months", monthly_max_df.selectExpr("collect_list(struct(*))").scalar()
        )
        .selectExpr("*", f"greatest({prior_months_max}, {same_month_max}) AS reached")
        .selectExpr("loaded_at", "max_time", f"{watermark_expr} AS watermark")
    )


def summarize_staging_loads(
    staged_df: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each load's starting watermark, row and delivery counts, and latest delivery time."""
    loads_df = save(compute_load_watermarks(staged_df, policy))
    per_delivery_df = summarize(
        lookup_join(staged_df, loads_df, "loaded_at"),
        ["delivery_id", *loads_df.columns],
        "count(*) AS row_count",
        "count_if(delivery_ts < watermark) AS rows_behind",
    )
    per_load_df = summarize(
        per_delivery_df,
        loads_df.columns,
        "sum(row_count) AS row_count",
        "count(*) AS delivery_count",
        "sum(rows_behind) AS rows_behind",
    )
    first_seen_df = summarize(staged_df, ["delivery_id"], "min(loaded_at) AS loaded_at")
    new_counts_df = summarize(
        first_seen_df, ["loaded_at"], "count(*) AS new_deliveries"
    )
    return per_load_df.join(new_counts_df, "loaded_at", "left").fillna(
        {"new_deliveries": 0}
    )


def load_audit(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write and return the audit log of past staging loads, reconstructed from the staged rows."""
    loads_df = summarize_staging_loads(
        open_tables(spark, source).read(STG_DELIVERIES), policy
    )
    with output_warehouse(spark, root).run("audit loads") as run:
        return run.replace(LOAD_AUDIT, loads_df).read()


def delivery_revisions(spark: SparkSession, source: str) -> DataFrame:
    """Return the changed fields and amount deltas between consecutive versions of each delivery.

    A version is a distinct combination of the feed's fields, so re-sent duplicates are ignored.
    Versions are numbered globally and joined to their predecessor by row number, which avoids
    skew when a delivery has very many versions.
    """
    staged_df = open_tables(spark, source).read(STG_DELIVERIES)
    duplicate_ids_df = summarize(
        staged_df, ["delivery_id"], "count(*) AS copies"
    ).filter("copies > 1")
    versions_df = summarize(
        KeySet(duplicate_ids_df, "delivery_id").pick(staged_df),
        DELIVERY_FIELDS,
        "min(loaded_at) AS first_loaded_at",
    )
    sort_columns = dict.fromkeys(
        ("delivery_id", "first_loaded_at", "delivery_ts", *DELIVERY_FIELDS)
    )
    numbered_df = number_rows(versions_df, list(sort_columns), "place")
    previous_df = numbered_df.selectExpr(
        "delivery_id", "place + 1 AS place", "struct(*) AS previous"
    )
    offsets_df = summarize(numbered_df, ["delivery_id"], "min(place) AS first_place")
    revisions_df = lookup_join(
        numbered_df.join(previous_df, ["delivery_id", "place"]),
        offsets_df,
        "delivery_id",
    )
    changed_fields_sql = ", ".join(
        f"IF({f} <=> previous.{f}, NULL, '{f}')" for f in DELIVERY_FIELDS
    )
    return revisions_df.selectExpr(
        "delivery_id",
        "CAST(place - first_place + 1 AS int) AS version_no",
        "first_loaded_at",
        f"concat_ws(',', {changed_fields_sql}) AS changed_fields",
        f"{round_to_cents('sum - previous.sum')} AS sum_change",
        f"{round_to_cents('tip_sum - previous.tip_sum')} AS tip_change",
        "previous.rate AS previous_rate",
        "rate",
    )


def source_totals_as_of(spark: SparkSession, source: str) -> DataFrame:
    """Return source totals per order month as of the end of each month that had a load.

    The history is read once regardless of the number of as-of dates: when a delivery's current row
    changes, the old row is subtracted and the new one added, and these deltas are then accumulated.
    """
    staged_df = open_tables(spark, source).read(STG_DELIVERIES)
    as_of_expr = f"add_months({month_start('loaded_at')}, 1) AS as_of"
    monthly_df = summarize(
        staged_df,
        ["delivery_id", as_of_expr],
        f"max(struct({', '.join(RECENCY_COLUMNS)})) AS new",
    )
    # This window processes at most one row per delivery and month.
    preceding_window = f"PARTITION BY delivery_id ORDER BY as_of {PRECEDING_ROWS_FRAME}"
    changelog_df = (
        monthly_df.selectExpr(
            "as_of", "new", f"max(new) OVER ({preceding_window}) AS old"
        )
        .filter("old IS NULL OR new > old")
        .selectExpr("as_of", "stack(2, 1, new, -1, old) AS (sign, version)")
        .filter("version IS NOT NULL")
    )
    deltas_df = summarize(
        changelog_df,
        ["as_of", f"{month_start('version.order_ts')} AS order_month"],
        "sum(sign) AS delivery_count",
        "sum(IF(version.rate IS NULL, 0, sign)) AS rated_count",
        "sum(IF(sign > 0, version.sum, -version.sum)) AS total_sum",
        "sum(IF(sign > 0, version.tip_sum, -version.tip_sum)) AS tips_sum",
    )
    as_of_dates = (
        staged_df.selectExpr(as_of_expr)
        .distinct()
        .selectExpr("collect_list(as_of)")
        .scalar()
    )
    exploded_df = deltas_df.withColumn("closes", as_of_dates).selectExpr(
        "* EXCEPT (as_of, closes)",
        "explode(filter(closes, later -> later >= as_of)) AS as_of",
    )
    measures = {
        "delivery_count": "bigint",
        "rated_count": "bigint",
        "total_sum": MONEY_TOTAL,
        "tips_sum": MONEY_TOTAL,
    }
    return sum_measures(exploded_df, ["as_of", "order_month"], measures).filter(
        "delivery_count > 0"
    )
