"""Courier segmentation for tariff design."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wagewheel.functions.numbers import double_literal
from wagewheel.operators.deliveries import (
    DURATION_MINUTES,
    VALID_RATING_EXPR,
    get_current_deliveries,
    is_plausible_duration,
)
from wagewheel.operators.grouping import summarize
from wagewheel.schema import STG_DELIVERIES
from wagewheel.session import checkpoint_with_metrics
from wagewheel.sources.warehouse import open_tables

FEATURES = {
    "workload": "ln(delivery_count)",
    "rating": "mean_rate",
    "tipping": "tipped_share",
    "speed": "mean_minutes",
}


def courier_segments(
    spark: SparkSession, source: str, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster couriers by workload, rating, tipping and speed, using k-means on z-scores.

    Couriers with no valid rating or no plausible delivery duration are excluded.
    """
    profiles = summarize(
        get_current_deliveries(open_tables(spark, source).read(STG_DELIVERIES)),
        ["courier_id"],
        "count(*) AS delivery_count",
        f"avg({VALID_RATING_EXPR}) AS mean_rate",
        "avg(int(tip_sum > 0)) AS tipped_share",
        f"avg(IF({is_plausible_duration()}, {DURATION_MINUTES}, NULL)) AS mean_minutes",
    )
    profiles, stats = checkpoint_with_metrics(
        profiles.dropna(),
        *(f"avg({feature}) AS {name}_mean" for name, feature in FEATURES.items()),
        *(
            f"stddev_pop({feature}) AS {name}_spread"
            for name, feature in FEATURES.items()
        ),
    )
    z_scores = [
        f"({feature} - {double_literal(stats[f'{name}_mean'])}) / {double_literal(stddev)}"
        for name, feature in FEATURES.items()
        if (stddev := stats[f"{name}_spread"])
    ]
    if not z_scores:
        return profiles.selectExpr("*", "0 AS segment")
    features_df = profiles.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(z_scores)})"))
    )
    model = KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
