"""Adjust courier ratings for address bias and impute missing delivery ratings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wagewheel.functions.numbers import double_literal
from wagewheel.functions.times import time_literal
from wagewheel.models.additive import fit_additive, report_errors
from wagewheel.operators.deliveries import (
    DURATION_MINUTES,
    get_current_deliveries,
    is_plausible_duration,
)
from wagewheel.operators.ridge import fit_crossed_effects
from wagewheel.schema import STG_DELIVERIES
from wagewheel.session import checkpoint_with_metrics
from wagewheel.sources.warehouse import open_tables

IS_RATED = "rate BETWEEN 1 AND 5"
MIDDLE_RATING = 3.0
# All features are bounded so that outlier amounts or durations can't distort a prediction.
RATING_FEATURES = (
    "int(tip_sum > 0)",
    "int(tip_sum < 0)",
    "ln(least(greatest(sum, 100), 100000))",
    f"int({is_plausible_duration()})",
    *(
        f"IF({is_plausible_duration()}, least({DURATION_MINUTES}, {minutes}), 0)"
        for minutes in (20, 35, 50, 75, 120)
    ),
)


def courier_rating_adjusted(
    spark: SparkSession, source: str, penalty: float = 5.0, tolerance: float = 1e-6
) -> DataFrame:
    """Return each courier's raw mean rating and the rating adjusted for address bias.

    Courier and address effects are fitted jointly by ridge regression, so couriers aren't
    penalized for addresses that give low ratings, and small samples shrink toward the mean.
    """
    staged = open_tables(spark, source).read(STG_DELIVERIES)
    rated = get_current_deliveries(staged, "courier_id", "address", "rate").filter(
        IS_RATED
    )
    couriers, mean = fit_crossed_effects(
        rated, "courier_id", "address", "rate", penalty, tolerance
    )
    return couriers.selectExpr(
        "courier_id",
        "row_count AS rating_count",
        "target_sum / row_count AS mean_rate",
        f"{double_literal(mean)} + effect AS adjusted_rate",
    )


def missing_rating_model(
    spark: SparkSession,
    source: str,
    root: str | None = None,
    train_before: datetime = datetime(2023, 6, 1),
) -> DataFrame:
    """Predict the rating of every delivery that is unrated or came after the training period.

    The model uses the courier, address, duration, order value and tip. Its root mean squared
    error is reported against a baseline that always predicts the training mean.
    """
    is_training = f"(delivery_ts < {time_literal(train_before)} AND {IS_RATED}) IS TRUE"
    deliveries, baseline = checkpoint_with_metrics(
        get_current_deliveries(open_tables(spark, source).read(STG_DELIVERIES)).drop(
            "order_id"
        ),
        f"coalesce(avg(IF({is_training}, rate, NULL)), {MIDDLE_RATING}) AS mean",
    )
    train_df = deliveries.filter(is_training)
    factors = ["courier_id", "address"]
    model = fit_additive(train_df, "rate", factors, RATING_FEATURES, MIDDLE_RATING)
    predictions = model.predict(deliveries.filter(f"NOT ({is_training})")).selectExpr(
        "delivery_id",
        "rate AS actual_rate",
        "least(greatest(prediction, 1), 5) AS predicted_rate",
    )

    def rmse_expr(prediction: str) -> str:
        return f"sqrt(avg(IF(actual_rate BETWEEN 1 AND 5, pow(actual_rate - {prediction}, 2), NULL)))"

    error_exprs = rmse_expr("predicted_rate"), rmse_expr(
        double_literal(baseline["mean"])
    )
    return report_errors(predictions, "rating_rmse", *error_exprs, root)
