"""Payout breakdowns, trends and what-if analysis under alternative pay rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wagewheel.functions.numbers import round_to_cents, mean_to_two_decimals
from wagewheel.functions.times import month_number
from wagewheel.operators.grouping import summarize
from wagewheel.operators.joins import lookup_join
from wagewheel.operators.screening import REJECTION_COLUMN
from wagewheel.plans.facts import get_daily_facts, get_monthly_facts
from wagewheel.plans.ledger import (
    COURIER_MONTH_TOTALS,
    compute_monthly_payouts,
    flag_orphan_facts,
    aggregate_facts,
    with_courier_names,
)
from wagewheel.policy import DEFAULT_POLICY, Policy
from wagewheel.schema import COURIER_MONTH, DM_COURIER_LEDGER, PAYOUT_TIERS
from wagewheel.session import checkpoint
from wagewheel.sources.warehouse import open_tables, output_warehouse

PER_ORDER_TOTALS = replace(
    COURIER_MONTH_TOTALS, name="per_order_ledger_totals", part="'all'"
)
PER_ORDER_LEDGER = replace(DM_COURIER_LEDGER, name="per_order_ledger")
FACT_MEASURES = ("count", "total_sum", "rate", "tip_sum")

# Band bounds have one integer digit and two decimals, so in hundredths they lie strictly
# between these two sentinel steps. Ratings outside this range are clamped to it.
LOWEST_STEP, HIGHEST_STEP = -1000, 1000
UNRATED_STEP = HIGHEST_STEP + 1


def courier_month_tiers(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each courier-month's rating, tier, share of order value and minimum-pay top-up."""
    tariff = policy.tariff
    totals = aggregate_facts(get_monthly_facts(open_tables(spark, source)))
    share_pay = f"{tariff.share('tier')} * orders_total_sum"
    pay = round_to_cents(tariff.pay("tier", "orders_total_sum"))
    return totals.selectExpr("*", f"{tariff.tier()} AS tier").selectExpr(
        *COURIER_MONTH,
        "orders_count",
        "orders_total_sum",
        f"{mean_to_two_decimals('rate_sum', 'rated_count')} AS rate_avg",
        "tier",
        f"{round_to_cents(share_pay)} AS share_pay",
        f"{share_pay} < {tariff.minimum('tier')} AS minimum_applied",
        f"{pay} AS courier_order_sum",
        f"{round_to_cents(f'{pay} - {round_to_cents(share_pay)}')} AS top_up",
    )


def courier_tier_headroom(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each courier-month's distance in stars to the adjacent tiers, and the pay at each.

    Gaining ``stars_to_next_tier`` stars on the same orders would raise pay to
    ``pay_at_next_tier``; ``stars_to_spare`` can be lost without dropping to ``pay_at_lower_tier``.
    This tells the support team which rating disputes can affect a payout.
    """
    tariff = policy.tariff
    totals = aggregate_facts(get_monthly_facts(open_tables(spark, source))).filter(
        "rated_count > 0"
    )

    def min_stars_expr(tier: str) -> str:
        return f"CAST(ceil({tariff.rate_from(tier)} * rated_count) AS bigint)"

    return totals.selectExpr("*", f"{tariff.tier()} AS tier").selectExpr(
        *COURIER_MONTH,
        "rated_count",
        "tier",
        f"{min_stars_expr('tier + 1')} - rate_sum AS stars_to_next_tier",
        f"rate_sum - {min_stars_expr('tier')} AS stars_to_spare",
        f"{round_to_cents(tariff.pay('tier', 'orders_total_sum'))} AS courier_order_sum",
        f"{round_to_cents(tariff.pay('tier + 1', 'orders_total_sum'))} AS pay_at_next_tier",
        f"{round_to_cents(tariff.pay('tier - 1', 'orders_total_sum'))} AS pay_at_lower_tier",
    )


def ledger_per_order_floor(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write and return a ledger in which the tier's minimum applies to every order.

    Pricing an order requires the monthly rating, so the facts are aggregated first and the tier
    is joined back. No task has to hold all of a courier's orders for a month.
    """
    tables = open_tables(spark, source)
    tariff = policy.tariff
    facts = checkpoint(
        flag_orphan_facts(tables).selectExpr(
            *COURIER_MONTH, *FACT_MEASURES, REJECTION_COLUMN
        )
    )
    with output_warehouse(spark, root).run("settle per order") as run:
        totals = aggregate_facts(facts, [*COURIER_MONTH, REJECTION_COLUMN])
        totals = run.replace(PER_ORDER_TOTALS, totals).read()
        monthly_tiers = totals.selectExpr(*COURIER_MONTH, f"{tariff.tier()} AS tier")
        earnings = summarize(
            lookup_join(facts, monthly_tiers, *COURIER_MONTH, how="inner"),
            COURIER_MONTH,
            f"sum({tariff.pay('tier', 'total_sum')}) AS earned",
        )
        courier_months = with_courier_names(
            tables, totals.join(earnings, list(COURIER_MONTH))
        )
        payouts = compute_monthly_payouts(courier_months, policy, pay="earned")
        with_ids = run.numbered(PER_ORDER_LEDGER, payouts)
        return run.replace(PER_ORDER_LEDGER, with_ids).read().drop("id")


def expand_payout_tiers(tiers: DataFrame) -> DataFrame:
    """Return the matching band, or nulls, for each tariff and rating ``step`` (in hundredths).

    Expanding the bands turns a range join on the rating into an equi-join. If bands overlap,
    the lowest ``tier_id`` takes precedence.
    """
    in_band = f"""step != {UNRATED_STEP}
        AND coalesce(step >= rate_from * 100, true) AND coalesce(step < rate_to * 100, true)"""
    steps = tiers.dropna(subset=["tariff", "pay_share", "min_pay"]).selectExpr(
        "*", f"explode(sequence({LOWEST_STEP}, {UNRATED_STEP})) AS step"
    )
    band = f"min(struct(tier_id, pay_share, min_pay)) FILTER (WHERE {in_band}) AS band"
    return summarize(steps, ["tariff", "step"], band).select("tariff", "step", "band.*")


def payout_by_tariff(
    spark: SparkSession, source: str, tiers_in: str | None = None
) -> DataFrame:
    """Compute the pay for every courier-month under each tariff in ``payout_tiers``.

    One column applies the minimum per month and the other per order. If a tariff has no band for
    the rating, or the month has no rating, the row is retained with null amounts.
    ``tiers_in`` is the directory containing the tier table and defaults to ``source``.
    """
    tables = open_tables(spark, source)
    band_lookup = expand_payout_tiers(
        open_tables(spark, tiers_in or source).read(PAYOUT_TIERS)
    )
    facts = checkpoint(
        get_monthly_facts(tables).selectExpr(*COURIER_MONTH, *FACT_MEASURES)
    )
    rating_hundredths = "floor(CAST(rate_sum AS decimal(20,0)) * 100 / rated_count)"
    step = f"CAST(greatest({LOWEST_STEP}, least({HIGHEST_STEP}, {rating_hundredths})) AS int)"
    courier_months = aggregate_facts(facts).selectExpr(
        *COURIER_MONTH, f"IF(rated_count > 0, {step}, {UNRATED_STEP}) AS step"
    )
    pay_terms = lookup_join(courier_months, band_lookup, "step", how="inner")
    return summarize(
        lookup_join(facts, pay_terms, *COURIER_MONTH, how="inner"),
        ["tariff", *COURIER_MONTH, "tier_id", "pay_share", "min_pay"],
        f"{round_to_cents('greatest(min_pay, pay_share * sum(total_sum))')} AS monthly_minimum_pay",
        f"{round_to_cents('sum(greatest(min_pay, pay_share * total_sum))')} AS per_order_minimum_pay",
    ).drop("pay_share", "min_pay")


def payout_accrual_by_day(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each courier's month-to-date reward per day and the daily accrual.

    The reward is computed as if the month ended that day. The accrual can be negative when
    the day's ratings drop the monthly average into a lower tier.
    """
    tariff = policy.tariff
    daily_totals = aggregate_facts(
        get_daily_facts(open_tables(spark, source)), ["courier_id", "order_date"]
    )
    daily_totals = daily_totals.selectExpr(
        "*", "trunc(order_date, 'month') AS order_month"
    )
    # Each window partition has at most 31 daily totals.
    mtd_window = "OVER (PARTITION BY courier_id, order_month ORDER BY order_date)"
    running_totals = daily_totals.selectExpr(
        *("courier_id", "order_month", "order_date"),
        f"{round_to_cents(f'sum(orders_total_sum) {mtd_window}')} AS total_to_date",
        f"{round_to_cents(f'sum(courier_tips_sum) {mtd_window}')} AS tips_to_date",
        f"sum(rate_sum) {mtd_window} AS rate_sum",
        f"sum(rated_count) {mtd_window} AS rated_count",
    ).selectExpr("*", f"{tariff.tier()} AS tier")
    reward = tariff.reward(tariff.pay("tier", "total_to_date"), "tips_to_date")
    accrual = f"reward_to_date - coalesce(lag(reward_to_date) {mtd_window}, 0)"
    return running_totals.selectExpr(
        "*", f"{round_to_cents(reward)} AS reward_to_date"
    ).selectExpr(
        *("courier_id", "order_date", "total_to_date", "tier", "reward_to_date"),
        f"{round_to_cents(accrual)} AS day_accrual",
    )


def courier_tier_transitions(
    spark: SparkSession, source: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the couriers in each month-over-month tier transition.

    Tier 0 means the courier was inactive. An active month without ratings has a null tier.
    """
    totals = aggregate_facts(get_monthly_facts(open_tables(spark, source)))
    unrated_tier = len(policy.tariff.tiers) + 1
    monthly_tiers = totals.selectExpr(
        "courier_id",
        f"{month_number('settlement_year', 'settlement_month')} AS worked",
        f"coalesce({policy.tariff.tier()}, {unrated_tier}) AS tier",
    ).filter("worked IS NOT NULL")
    stacked_tiers = monthly_tiers.selectExpr(
        "courier_id",
        "stack(2, worked, 0, tier, worked + 1, tier, 0) AS (period, before, after)",
    )
    transitions = summarize(
        stacked_tiers,
        ["courier_id", "period"],
        "max(before) AS from_tier",
        "max(after) AS to_tier",
    )
    counts = summarize(
        transitions, ["period", "from_tier", "to_tier"], "count(*) AS courier_count"
    )
    return (
        counts.selectExpr(
            "*", "max(to_tier) OVER (PARTITION BY period) > 0 AS has_facts"
        )
        .filter("has_facts AND from_tier + to_tier > 0")
        .selectExpr(
            "CAST(floor(period / 12) AS int) AS settlement_year",
            "CAST(pmod(period, 12) + 1 AS int) AS settlement_month",
            *(
                f"nullif({tier}, {unrated_tier}) AS {tier}"
                for tier in ("from_tier", "to_tier")
            ),
            "courier_count",
        )
    )
