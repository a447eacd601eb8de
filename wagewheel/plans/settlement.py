"""End-to-end pipelines: staging, dimensions, facts and the ledger, in dependency order.

Each stage is idempotent and is published before the next begins. An interrupted run resumes
after its last published stage.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wagewheel.functions.times import time_bucket_index, time_literal
from wagewheel.operators.grouping import sum_measures, union_by_name
from wagewheel.operators.joins import is_broadcastable, split_possible_duplicates
from wagewheel.plans.detail import DetailLoad
from wagewheel.plans.ledger import with_source_courier_id, settle
from wagewheel.plans.staging import read_all_quarantined, stage_feeds
from wagewheel.policy import DEFAULT_POLICY, Policy
from wagewheel.schema import (
    API_RESPONSES,
    COURIER_MONTH,
    DM_COURIER_LEDGER,
    LEDGER_MEASURES,
    MONTH,
    STG_COURIERS,
    STG_DELIVERIES,
    TEXT,
    WAREHOUSE_TABLES,
)
from wagewheel.session import new_scratch_folder
from wagewheel.sources.files import Folder
from wagewheel.sources.warehouse import (
    LoadResult,
    Run,
    Tables,
    Warehouse,
    open_tables,
    output_warehouse,
)

PROGRESS_KEY = "settlement"

# Called with the stage name and an event: "written" or "published".
Listener = Callable[[str, str], None]


def settle_staging(run: Run, policy: Policy = DEFAULT_POLICY) -> LoadResult:
    """Run every stage after staging without publishing, and return the totals of the new facts."""
    detail_load = DetailLoad(run, policy)
    detail_load.load_dimensions()
    detail_load.load_facts()
    return settle(run, policy)


def run_settlement(
    responses: DataFrame,
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    strict: bool = False,
    listener: Listener = lambda stage, event: None,
) -> None:
    """Run the pipeline from landed responses to the published ledger.

    The run is labeled with the latest ``run_ts``. If the previous run had the same responses and
    didn't finish, and nothing has been staged since, its published stages are skipped.
    """
    label, response_count = responses.selectExpr(
        "CAST(max(run_ts) AS string)", "count(*)"
    ).first()
    with warehouse.run(label or "no responses", strict) as run:
        detail_load = DetailLoad(run, policy)
        stages = {
            "staging": partial(stage_feeds, run, responses, policy=policy),
            "dimensions": detail_load.load_dimensions,
            "facts": detail_load.load_facts,
            "ledger": partial(settle, run, policy),
        }

        def get_input_signature() -> dict[str, object]:
            return {
                "run": label,
                "responses": response_count,
                "staged": run.folders(STG_DELIVERIES)[-1:],
            }

        progress = run.state.progress.get(PROGRESS_KEY, {})
        pending = (
            progress["due"]
            if progress.get("inputs") == get_input_signature() and progress["due"]
            else list(stages)
        )
        while pending:
            stage, *pending = pending
            stages[stage]()
            listener(stage, "written")
            run.state.progress[PROGRESS_KEY] = {
                "inputs": get_input_signature(),
                "due": pending,
            }
            run.publish()
            listener(stage, "published")


def backfill(
    responses: DataFrame,
    warehouse: Warehouse,
    policy: Policy = DEFAULT_POLICY,
    strict: bool = False,
) -> None:
    """Replay landed runs in chronological order, starting from the warehouse's last recorded run."""
    progress = warehouse.published().state.progress.get(PROGRESS_KEY)
    if progress and (last_run := progress["inputs"]["run"]):
        responses = responses.filter(f"run_ts >= TIMESTAMP_NTZ '{last_run}'")
    # Partition the responses by run up front to avoid a full scan for each run.
    scratch_folder = Folder(
        warehouse.spark, new_scratch_folder(warehouse.spark, "runs")
    )
    responses_by_run = responses.withColumn(
        "run", expr(time_bucket_index("run_ts", timedelta(microseconds=1)))
    )
    responses_by_run.hint("rebalance", "run").write.partitionBy("run").parquet(
        scratch_folder.root
    )
    for run_index in sorted(
        int(name[4:]) for name in scratch_folder.names("") if name.startswith("run=")
    ):
        run_responses = warehouse.spark.read.schema(responses.schema).parquet(
            scratch_folder.url(f"run={run_index}")
        )
        run_settlement(run_responses, warehouse, policy, strict)


def settlement_daily_run(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    strict: bool = False,
) -> DataFrame:
    """Run the daily settlement over all landed responses and return the published ledger."""
    warehouse = output_warehouse(spark, root, copy_of=source)
    run_settlement(
        open_tables(spark, source).read(API_RESPONSES), warehouse, policy, strict
    )
    return with_source_courier_id(warehouse.published())


def settlement_run_report(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the daily settlement and return written and quarantined row counts per table.

    ``outcome`` is ``written`` or the quarantine reason. A feed's failed responses and invalid
    records count under its staging table. Without ``root``, this is a dry run.
    """
    warehouse = output_warehouse(spark, root, copy_of=source)
    before = warehouse.published()
    run_settlement(open_tables(spark, source).read(API_RESPONSES), warehouse, policy)
    after = warehouse.published()
    loads = warehouse.load_log().filter(f"publication > {before.state.number}")
    rejects = read_all_quarantined(after, since=before)
    outcomes = union_by_name(
        loads.selectExpr("table_name", "'written' AS outcome", "row_count"),
        rejects.selectExpr("table_name", "reason AS outcome", "1 AS row_count"),
    )
    counts = sum_measures(outcomes, ["table_name", "outcome"], {"row_count": "bigint"})
    return counts.withColumn(
        "watermark", lit(after.state.watermark).cast("timestamp_ntz")
    )


def settlement_run_by_run(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    strict: bool = False,
) -> DataFrame:
    """Backfill an empty warehouse from the landed runs in order and return the final ledger."""
    warehouse = output_warehouse(spark, root)
    backfill(open_tables(spark, source).read(API_RESPONSES), warehouse, policy, strict)
    return with_source_courier_id(warehouse.published())


def ledger_rebuild_from_staging(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the detail layer and ledger from staged history alone and return the ledger."""
    warehouse = output_warehouse(
        spark, root, copy_of=source, only=(STG_COURIERS, STG_DELIVERIES)
    )
    with warehouse.run("rebuild", strict) as run:
        settle_staging(run, policy)
        return with_source_courier_id(run)


def ledger_touched_months(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    second_load_from: datetime = datetime(2023, 7, 1),
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Settle the staged history in two loads and return the ledger rows changed by the second.

    Facts from the first load are not updated by later revisions. A late-arriving order counts in
    its original month, however old. Each row includes its added order count and previous reward.
    """
    source_tables = open_tables(spark, source)
    staged = source_tables.read(STG_DELIVERIES)
    first_load_filter = f"loaded_at < {time_literal(second_load_from)}"
    warehouse = output_warehouse(spark, root, copy_of=source, only=(STG_COURIERS,))
    with warehouse.run("first load") as run:
        run.append(STG_DELIVERIES, staged.filter(first_load_filter))
        settle_staging(run, policy)
    before = warehouse.published()
    with warehouse.run("second load") as run:
        run.append(STG_DELIVERIES, staged.filter(f"NOT {first_load_filter}"))
        new_fact_totals = settle_staging(run, policy)

    previous_ledger = before.read(DM_COURIER_LEDGER, new_fact_totals.parts).selectExpr(
        *COURIER_MONTH,
        "orders_count AS previous_count",
        "courier_reward_sum AS previous_reward_sum",
    )
    added_counts = new_fact_totals.read().selectExpr(
        *COURIER_MONTH, "CAST(orders_count AS int) AS orders_added"
    )
    # A month with new facts but an unchanged count was quarantined and still has its old row.
    changed_rows = (
        run.read(DM_COURIER_LEDGER, new_fact_totals.parts)
        .join(added_counts, list(COURIER_MONTH))
        .join(previous_ledger, list(COURIER_MONTH), "left")
        .filter("orders_count IS DISTINCT FROM previous_count")
    )
    output_columns = (
        "courier_name",
        *MONTH,
        "orders_added",
        "previous_reward_sum",
        *LEDGER_MEASURES,
    )
    return with_source_courier_id(
        run, changed_rows.selectExpr("courier_id", *output_columns)
    )


class RunStopped(Exception):
    """Raised to interrupt a run deliberately."""


def stop_at(stage: str, event: str) -> Listener:
    """Return a listener that raises ``RunStopped`` when ``stage`` emits ``event``."""

    def listener(*stage_event: str) -> None:
        if stage_event == (stage, event):
            raise RunStopped(f"stopped with {stage} {event}")

    return listener


def settlement_run_restart(
    spark: SparkSession, source: str, root: str | None = None
) -> DataFrame:
    """Simulate failure recovery: interrupt the daily run twice, resume it and return row counts.

    The first interruption comes after staging is published, the second after new facts are written
    but before they are published. Each restart recovers its state from the warehouse path alone.
    """
    before = output_warehouse(spark, root, copy_of=source).published()
    warehouse_path = before.folder.root
    responses = open_tables(spark, source).read(API_RESPONSES)
    for stop_listener in (stop_at("staging", "published"), stop_at("facts", "written")):
        with suppress(RunStopped):
            run_settlement(
                responses, Warehouse(spark, warehouse_path), listener=stop_listener
            )
    run_settlement(responses, Warehouse(spark, warehouse_path))
    return compare_table_counts(before, Warehouse(spark, warehouse_path).published())


def compare_table_counts(before: Tables, after: Tables) -> DataFrame:
    """Return each table's row count in both snapshots and its distinct key count in ``after``."""
    counts = []
    for table in WAREHOUSE_TABLES:
        name_expr = f"'{table.name}' AS table_name"
        distinct_count_expr = f"count(DISTINCT {', '.join(table.key)}) AS keys_after"
        counts.append(
            before.read(table).selectExpr(name_expr, "count(*) AS rows_before")
        )
        df, (key, *other_keys) = after.read(table), table.key
        if table.columns[key] == TEXT and not other_keys and not is_broadcastable(df):
            unique_rows, df = split_possible_duplicates(df, key)
            key_count_expr = f"count({key}) AS keys_after"
            counts.append(
                unique_rows.selectExpr(
                    name_expr, "count(*) AS rows_after", key_count_expr
                )
            )
        counts.append(
            df.selectExpr(name_expr, "count(*) AS rows_after", distinct_count_expr)
        )
    measures = dict.fromkeys(("rows_before", "rows_after", "keys_after"), "bigint")
    return sum_measures(union_by_name(*counts), ["table_name"], measures)
