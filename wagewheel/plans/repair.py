"""Deduplicate a detail layer in which earlier loads stored business keys more than once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wagewheel.operators.deliveries import get_current_deliveries
from wagewheel.operators.grouping import union_by_name, summarize
from wagewheel.operators.joins import lookup_join
from wagewheel.operators.screening import REJECTION_COLUMN, require_unique
from wagewheel.plans.facts import restate_facts
from wagewheel.plans.ledger import (
    with_source_courier_id,
    compute_monthly_payouts,
    settle,
)
from wagewheel.policy import DEFAULT_POLICY, Policy
from wagewheel.schema import (
    COURIER_MONTH,
    DETAIL_TABLES,
    DIMENSIONS,
    DM_COURIER_LEDGER,
    DM_ORDERS,
    FCT_SALES,
    FOREIGN_KEYS,
    LEDGER_MEASURES,
    MONTH,
    REPLACED_IDS,
    STG_DELIVERIES,
    Table,
)
from wagewheel.session import checkpoint, run_concurrently
from wagewheel.sources.warehouse import LoadResult, Run, open_tables, output_warehouse


def build_id_replacements(table: Table, df: DataFrame) -> DataFrame:
    """Map each duplicate row's id to the lowest id with the same business key.

    Rows with a null key are never treated as duplicates.
    """
    key_stats = summarize(df, table.key, "min(id) AS kept_id", "count(*) AS copies")
    duplicates = lookup_join(
        df, key_stats.filter("copies > 1"), *table.key, how="inner"
    ).filter("id != kept_id")
    return duplicates.selectExpr(
        f"'{table.name}' AS table_name", "id AS removed_id", "kept_id"
    )


def remap_foreign_keys(
    run: Run, table: Table, df: DataFrame | None = None
) -> DataFrame:
    """Return the table's rows with foreign keys remapped from removed ids to surviving ids."""
    df = run.read(table) if df is None else df
    for _, column, parent in (fk for fk in FOREIGN_KEYS if fk.child is table):
        id_mapping = run.read(REPLACED_IDS, [parent.name])
        joined = lookup_join(
            df, id_mapping.selectExpr(f"removed_id AS {column}", "kept_id"), column
        )
        remap_expr = f"coalesce(kept_id, {column}) AS {column}"
        df = joined.selectExpr(f"* EXCEPT ({column}, kept_id)", remap_expr)
    return df


def merge_duplicates(run: Run) -> LoadResult:
    """Deduplicate the detail layer, keeping the lowest id per business key.

    The id mapping is written first. It is usually small, so Spark can broadcast it and rewrite
    the tables without a shuffle. Facts are deduplicated last, after their order ids are remapped.
    Returns the id mapping for the removed facts.
    """
    run.append(
        REPLACED_IDS,
        union_by_name(
            *(build_id_replacements(table, run.read(table)) for table in DIMENSIONS)
        ),
    )
    removed_facts = run.append(
        REPLACED_IDS,
        build_id_replacements(FCT_SALES, remap_foreign_keys(run, FCT_SALES)),
    )

    def deduplicate_table(table: Table) -> None:
        removed_ids = run.read(REPLACED_IDS, [table.name]).selectExpr(
            "removed_id AS id"
        )
        run.replace(
            table, remap_foreign_keys(run, table).join(removed_ids, "id", "left_anti")
        )
        require_unique(run.read(table).dropna(subset=table.key), table.key, table.name)

    run_concurrently(
        run.spark, *(partial(deduplicate_table, table) for table in DETAIL_TABLES)
    )
    return removed_facts


def consolidate_ledger(run: Run, policy: Policy) -> DataFrame:
    """Remap ledger rows to surviving courier ids and merge rows for the same courier and month.

    A merged row keeps the lowest id and that row's courier name. Its payout is recomputed from the
    combined totals and the order-weighted average rating, so the monthly minimum is paid only once.
    A merged row that fails validation is quarantined and its original rows are left unchanged.
    Returns each ``id`` with its previous reward total.
    """
    existing = run.read(DM_COURIER_LEDGER)
    remapped = remap_foreign_keys(
        run, DM_COURIER_LEDGER, existing.selectExpr("*", "courier_id AS stored_under")
    )
    weight_expr = "CAST(greatest(orders_count, 1) AS bigint) * 100"
    totals = summarize(
        remapped,
        COURIER_MONTH,
        "count(*) AS stored_rows",
        "min(id) AS id",
        "min_by(courier_name, id) AS courier_name",
        f"sum(rate_avg * {weight_expr}) AS rate_sum",
        f"sum({weight_expr}) AS rated_count",
        "sum(courier_reward_sum) AS previous_reward_sum",
        *(
            f"sum({m}) AS {m}"
            for m in ("orders_count", "orders_total_sum", "courier_tips_sum")
        ),
    )
    merged = checkpoint(
        compute_monthly_payouts(totals.filter("stored_rows > 1"), policy)
    )
    rejection_flags = merged.selectExpr(
        *COURIER_MONTH, f"{REJECTION_COLUMN} IS NOT NULL AS refused"
    )
    unmerged = lookup_join(remapped, rejection_flags, *COURIER_MONTH).filter(
        "refused IS NOT FALSE"
    )
    ledger = union_by_name(
        merged,
        unmerged.selectExpr(
            *("id", "courier_name", *MONTH, *LEDGER_MEASURES),
            "IF(refused, stored_under, courier_id) AS courier_id",
            "courier_reward_sum AS previous_reward_sum",
        ),
    )
    run.replace(DM_COURIER_LEDGER, ledger)
    return ledger.filter(f"{REJECTION_COLUMN} IS NULL").select(
        "id", "previous_reward_sum"
    )


def detail_layer_dedup(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Deduplicate the detail layer and return each surviving fact with its removed duplicate count.

    Ledger rows are remapped to the surviving couriers, but are not recomputed from the facts.
    """
    with output_warehouse(spark, root, copy_of=source).run("merge duplicates") as run:
        removed_counts = summarize(
            merge_duplicates(run).read(), ["kept_id AS id"], "count(*) AS removed"
        )
        consolidate_ledger(run, policy)
        orders = run.read(DM_ORDERS).selectExpr("id AS order_id", "timestamp_id")
        facts = (
            run.read(FCT_SALES)
            .join(removed_counts, "id", "left")
            .join(orders, "order_id", "left")
        )
        return facts.selectExpr(
            *(
                "id",
                "order_id",
                "courier_id",
                "timestamp_id",
                "total_sum",
                "rate",
                "tip_sum",
            ),
            "coalesce(removed, 0) AS facts_removed",
        )


def ledger_after_repair(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    damaged_ledger: str = "dm_courier_ledger_doubled",
) -> DataFrame:
    """Deduplicate the detail layer, restate facts and recompute the ledger in one publication.

    If ``source`` has a table named ``damaged_ledger``, the repair starts from that ledger. Returns
    the ledger, with one row per courier and month unless the merged row was quarantined.
    ``previous_reward_sum`` is the total previously published under all of the courier's ids, or null.
    """
    source_tables = open_tables(spark, source).preferring(
        DM_COURIER_LEDGER, damaged_ledger
    )
    with output_warehouse(spark, root, copy_of=source_tables).run("repair") as run:
        merge_duplicates(run)
        restate_facts(run, get_current_deliveries(run.read(STG_DELIVERIES)))
        previous_rewards = consolidate_ledger(run, policy)
        settle(run, policy, afresh=True)
    return with_source_courier_id(
        run,
        remap_foreign_keys(run, DM_COURIER_LEDGER).join(previous_rewards, "id", "left"),
    )
