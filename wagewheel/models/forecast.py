"""Forecast next month's reward per courier for cash flow planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewheel.functions.numbers import double_literal
from wagewheel.functions.times import month_number
from wagewheel.models.additive import report_errors
from wagewheel.operators.grouping import summarize
from wagewheel.schema import DM_COURIER_LEDGER, MONTH
from wagewheel.session import checkpoint
from wagewheel.sources.warehouse import open_tables

# Exponential decay: the weight of a month relative to the following month.
DECAY = 0.5
# Growth is capped and rounded to three decimals to bound the histogram for its exact median.
MAX_GROWTH = 10


def courier_reward_forecast(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    year: int = 2022,
    month: int = 12,
) -> DataFrame:
    """Forecast the given month's reward for every courier paid in the previous month.

    A courier's level is the exponentially weighted mean of rewards to date. It is multiplied by
    the historical median ratio of next month's reward to level, counting churned couriers as 0.
    The mean absolute error is reported against a baseline of the previous month's median reward.
    """
    prev_period = year * 12 + month - 2
    rewards = summarize(
        open_tables(spark, source).read(DM_COURIER_LEDGER),
        ["courier_id", f"{month_number(*MONTH)} AS period"],
        "max(courier_reward_sum) AS reward",
    ).filter(f"period <= {prev_period + 1}")
    # The window processes one row per courier and month, and the level uses no future data.
    window = "OVER (PARTITION BY courier_id ORDER BY period)"
    weight = f"pow({DECAY}, {prev_period} - period)"
    level = f"try_divide(sum({weight} * greatest(reward, 0)) {window}, sum({weight}) {window})"
    next_reward = f"IF(lead(period) {window} = period + 1, lead(reward) {window}, 0)"
    history = checkpoint(
        rewards.selectExpr("*", f"{level} AS level", f"{next_reward} AS next_reward")
    )
    growth_ratio = f"round(least(greatest(next_reward, 0) / level, {MAX_GROWTH}), 3)"
    median_growth, median_reward = history.selectExpr(
        f"coalesce(median(IF(period < {prev_period} AND level > 0, {growth_ratio}, NULL)), 1)",
        f"coalesce(percentile_approx(IF(period = {prev_period}, reward, NULL), 0.5), 0)",
    ).first()
    forecasts = history.filter(f"period = {prev_period}").selectExpr(
        "courier_id",
        "reward AS last_reward",
        "next_reward AS actual_reward",
        f"level * {double_literal(median_growth)} AS forecast_reward",
    )
    prediction_exprs = "forecast_reward", double_literal(median_reward)
    error_exprs = (
        f"avg(abs(actual_reward - {prediction}))" for prediction in prediction_exprs
    )
    return report_errors(forecasts, "reward_mae", *error_exprs, root)
