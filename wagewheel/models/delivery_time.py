"""Predict delivery duration from features available at order time."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wagewheel.functions.numbers import double_literal
from wagewheel.functions.times import time_literal
from wagewheel.models.additive import fit_additive, report_errors
from wagewheel.operators.deliveries import (
    DURATION_MINUTES,
    MAX_PLAUSIBLE_DURATION,
    get_current_deliveries,
    is_plausible_duration,
)
from wagewheel.schema import STG_DELIVERIES
from wagewheel.session import checkpoint
from wagewheel.sources.warehouse import open_tables

DEFAULT_MINUTES = 40.0
# The street (the address up to its first comma) is a fallback for addresses with little history.
TIME_FACTORS = ("courier_id", "street", "address")
TIME_FEATURES = (
    *(f"int(order_hour = {hour})" for hour in range(1, 24)),
    "int(sum > 0)",
    "ln(least(greatest(sum, 100), 20000))",
)


def delivery_time_model(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    train_before: datetime = datetime(2023, 6, 1),
) -> DataFrame:
    """Predict the duration in minutes of every delivery ordered after the training period.

    The model is fitted on log duration to target the median, using the courier, address, order
    hour and order value. Its mean absolute error is reported against a baseline that always
    predicts the training median.
    """
    staged = open_tables(spark, source).read(STG_DELIVERIES)
    input_cols = ("order_ts", "courier_id", "address", "sum")
    deliveries = checkpoint(
        get_current_deliveries(staged, "delivery_ts", *input_cols).selectExpr(
            "* EXCEPT (delivery_ts)",
            "hour(order_ts) AS order_hour",
            "substring_index(address, ',', 1) AS street",
            f"{DURATION_MINUTES} AS actual_minutes",
            f"{is_plausible_duration()} AS plausible",
        )
    )
    is_before_cutoff = f"order_ts < {time_literal(train_before)}"
    train_df = deliveries.filter(f"{is_before_cutoff} AND plausible")
    default = math.log(DEFAULT_MINUTES)
    model = fit_additive(
        train_df, "ln(actual_minutes)", TIME_FACTORS, TIME_FEATURES, default
    )
    max_minutes = MAX_PLAUSIBLE_DURATION / timedelta(minutes=1)
    predictions = model.predict(
        deliveries.filter(f"NOT {is_before_cutoff}")
    ).selectExpr(
        *("delivery_id", "actual_minutes", "plausible"),
        f"least(greatest(exp(prediction), 0.01), {max_minutes}) AS predicted_minutes",
    )

    def mae_expr(prediction: str) -> str:
        return f"avg(IF(plausible, abs(actual_minutes - {prediction}), NULL))"

    median = train_df.selectExpr("percentile_approx(actual_minutes, 0.5)").first()[0]
    error_exprs = mae_expr("predicted_minutes"), mae_expr(
        double_literal(median or DEFAULT_MINUTES)
    )
    return report_errors(predictions, "delivery_minutes_mae", *error_exprs, root).drop(
        "plausible"
    )
