"""The monthly courier payout ledger.

Facts are first aggregated into exact totals per courier-month, stored alongside the ledger.
Facts are insert-only, so an incremental load aggregates only the new facts and recomputes payouts
only for the affected courier-months. Amounts stay exact until they are written.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wagewheel.functions.numbers import mean_to_two_decimals
from wagewheel.operators.grouping import sum_measures, summarize
from wagewheel.operators.joins import (
    flag_existing_ids,
    is_broadcastable,
    lookup_join,
    prefilter_by_keys,
)
from wagewheel.operators.screening import (
    REJECTION_COLUMN,
    Rules,
    fits_types,
    not_negative,
    not_null,
    flag_invalid_rows,
)
from wagewheel.plans.facts import join_fact_dimensions
from wagewheel.policy import DEFAULT_POLICY, Policy
from wagewheel.schema import (
    SETTLEMENT_MONTH_PARTITION,
    COURIER_MONTH,
    DM_COURIER,
    DM_COURIER_LEDGER,
    FCT_SALES,
    LEDGER_MEASURES,
    MONTH,
    MONTH_TOTALS,
    REPLACED_IDS,
    Table,
)
from wagewheel.session import checkpoint
from wagewheel.sources.warehouse import (
    Increment,
    LoadResult,
    Run,
    Tables,
    output_warehouse,
)

COURIER_MONTH_TOTALS = Table(
    "cdm",
    "courier_month_totals",
    {"courier_id": "bigint", **MONTH, **MONTH_TOTALS},
    part=SETTLEMENT_MONTH_PARTITION,
)
# A fact's contribution to its monthly totals: ``sign`` is 1 to add it and -1 to reverse it.
SIGNED_TOTALS = (
    "sign AS orders_count",
    "IF(sign > 0, total_sum, -total_sum) AS orders_total_sum",
    "IF(sign > 0, tip_sum, -tip_sum) AS courier_tips_sum",
    "sign * CAST(rate AS bigint) AS rate_sum",
    "IF(rate IS NULL, 0, sign) AS rated_count",
)
FACT_INTEGRITY_RULES = {
    "unknown_order": "courier_id IS NULL",
    "unknown_courier": "courier_known IS NULL",
    "unknown_month": "settlement_year IS NULL OR settlement_month IS NULL",
}


def aggregate_facts(
    facts: DataFrame, group_keys: Iterable[str] = COURIER_MONTH
) -> DataFrame:
    """Aggregate facts into exact totals. Unrated facts count towards amounts but not ratings."""
    return summarize(
        facts,
        group_keys,
        "sum(count) AS orders_count",
        "sum(total_sum) AS orders_total_sum",
        "sum(tip_sum) AS courier_tips_sum",
        "coalesce(sum(rate), 0) AS rate_sum",
        "count(rate) AS rated_count",
    )


def flag_orphan_facts(tables: Tables, subset: DataFrame | None = None) -> DataFrame:
    """Join facts to their dimensions and flag those with no matching order, courier or month."""
    couriers = tables.read(DM_COURIER).selectExpr("id AS courier_id")
    facts = join_fact_dimensions(tables, subset).drop(
        "source_order_id", "order_ts", "day", "order_date"
    )
    if subset is not None and not is_broadcastable(couriers):
        facts = checkpoint(facts)
        couriers = prefilter_by_keys(couriers, facts, "courier_id")
    return flag_invalid_rows(
        flag_existing_ids(facts, couriers, "courier_id", "courier_known"),
        FACT_INTEGRITY_RULES,
    )


def with_courier_names(
    tables: Tables, df: DataFrame, prefilter: bool = False
) -> DataFrame:
    names = tables.read(DM_COURIER).selectExpr("id AS courier_id", "courier_name")
    return lookup_join(
        df,
        prefilter_by_keys(names, df, "courier_id") if prefilter else names,
        "courier_id",
    )


def compute_monthly_payouts(
    totals: DataFrame,
    policy: Policy,
    pay: str | None = None,
    more_rules: Rules | None = None,
) -> DataFrame:
    """Compute ledger rows from totals that include ``courier_name``, and flag invalid rows.

    ``pay`` is the SQL expression for order pay. It defaults to the tier's share of the order
    total, subject to a single monthly minimum.
    """
    tariff = policy.tariff
    payouts = totals.selectExpr(
        "*",
        f"{mean_to_two_decimals('rate_sum', 'rated_count')} AS rate_avg",
        f"{tariff.fee('orders_total_sum')} AS order_processing_fee",
        f"{pay or tariff.pay(tariff.tier(), 'orders_total_sum')} AS courier_order_sum",
    ).selectExpr(
        "*",
        f"{tariff.reward('courier_order_sum', 'courier_tips_sum')} AS courier_reward_sum",
    )
    rules = {
        "no_rating": "rated_count = 0",
        **not_null("courier_name"),
        **not_negative("rate_sum", *LEDGER_MEASURES),
        **fits_types(LEDGER_MEASURES),
        "name_length": policy.long_name("courier_name"),
    }
    return flag_invalid_rows(payouts, {**rules, **(more_rules or {})})


def merge_ledger(existing: DataFrame, payouts: DataFrame) -> DataFrame:
    """Upsert payouts into the ledger without deleting any rows.

    Matched rows take the new measures but keep their id and name. New rows have a null ``id``.
    A rejected row never matches, so the existing row is left unchanged.
    """
    incoming = payouts.selectExpr(
        *(f"{name} AS new_{name}" for name in (*COURIER_MONTH, "courier_name")),
        *(
            f"try_cast({name} AS {dtype}) AS new_{name}"
            for name, dtype in LEDGER_MEASURES.items()
        ),
        REJECTION_COLUMN,
    )
    keys_match = " AND ".join(f"{name} = new_{name}" for name in COURIER_MONTH)
    return existing.join(
        incoming, expr(f"{keys_match} AND {REJECTION_COLUMN} IS NULL"), "full"
    ).selectExpr(
        "id",
        *(
            f"coalesce({name}, new_{name}) AS {name}"
            for name in (*COURIER_MONTH, "courier_name")
        ),
        *(f"coalesce(new_{name}, {name}) AS {name}" for name in LEDGER_MEASURES),
        REJECTION_COLUMN,
    )


def settle(
    run: Run, policy: Policy = DEFAULT_POLICY, afresh: bool = False
) -> LoadResult:
    """Update the ledger from the facts and return the load result for the totals written.

    All facts are reprocessed if ``afresh`` is set, on the first call, after facts were rewritten,
    and after a policy change. Otherwise only the facts added since the last call are read.
    """
    facts = Increment(run, FCT_SALES, "ledger", policy, afresh)
    incremental = not facts.is_whole
    if incremental and facts.is_empty:
        return LoadResult(run, COURIER_MONTH_TOTALS, [], [], 0, 0)
    flagged = flag_orphan_facts(run, facts.rows if incremental else None)
    totals = aggregate_facts(flagged, [*COURIER_MONTH, REJECTION_COLUMN])
    with run.gathering_offences() as violations:
        totals_result = (run.append if incremental else run.replace)(
            COURIER_MONTH_TOTALS, totals
        )
        if totals_result.parts:
            _upsert_months(run, totals_result, policy, incremental)
    run.offended(DM_COURIER_LEDGER, violations)
    facts.acknowledge()
    return totals_result


def with_source_courier_id(
    tables: Tables, ledger: DataFrame | None = None
) -> DataFrame:
    """Replace surrogate keys with the source courier id in ``ledger`` (default: the full table)."""
    ledger = tables.read(DM_COURIER_LEDGER) if ledger is None else ledger
    couriers = tables.read(DM_COURIER).selectExpr("id AS courier_id", "object_id")
    output_columns = [
        name for name in ledger.columns if name not in ("id", "courier_id")
    ]
    return lookup_join(ledger, couriers, "courier_id").selectExpr(
        "object_id", *output_columns
    )


def courier_ledger_upsert(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    strict: bool = False,
) -> DataFrame:
    """Upsert payouts for all facts and return the ledger. ``kept_id`` is null for inserted rows."""
    with output_warehouse(spark, root, copy_of=source).run(
        "settle all facts", strict
    ) as run:
        last_existing_id = run.last_id(DM_COURIER_LEDGER)
        settle(run, policy, afresh=True)
        existing_id_expr = f"IF(id <= {last_existing_id}L, id, NULL) AS kept_id"
        return run.read(DM_COURIER_LEDGER).selectExpr(existing_id_expr, "* EXCEPT (id)")


def _upsert_months(
    run: Run, totals_result: LoadResult, policy: Policy, incremental: bool
) -> None:
    """Recompute payouts for the courier-months with new facts and upsert them into the ledger.

    A month that is still published under a replaced courier id would be paid twice, so it is
    quarantined until a repair successfully merges its rows.
    """
    totals = totals_result.read()
    existing = run.read(DM_COURIER_LEDGER, totals_result.parts)
    rules = {}
    if incremental:
        candidates = prefilter_by_keys(
            run.read(COURIER_MONTH_TOTALS, totals_result.parts), totals, *COURIER_MONTH
        )
        affected_totals = candidates.join(totals, list(COURIER_MONTH), "left_semi")
        totals = sum_measures(affected_totals, COURIER_MONTH, MONTH_TOTALS)
    if DM_COURIER.name in run.parts(REPLACED_IDS):
        id_mapping = run.read(REPLACED_IDS, [DM_COURIER.name])
        unmerged = existing.join(
            id_mapping, expr("courier_id = removed_id")
        ).selectExpr("kept_id AS courier_id", *MONTH, "true AS unfolded")
        totals = lookup_join(totals, unmerged.distinct(), *COURIER_MONTH)
        rules = {"paid_under_replaced_id": "unfolded"}
    payouts = compute_monthly_payouts(
        with_courier_names(run, totals, incremental), policy, more_rules=rules
    )
    merged = run.numbered(DM_COURIER_LEDGER, merge_ledger(existing, payouts))
    run.replace(DM_COURIER_LEDGER, merged, totals_result.parts)
