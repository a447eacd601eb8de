"""Linear regression with smoothed target encoding for high-cardinality categorical factors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wagewheel.functions.numbers import double_literal
from wagewheel.operators.grouping import summarize
from wagewheel.operators.joins import lookup_join
from wagewheel.session import checkpoint_with_metrics, save
from wagewheel.sources.warehouse import output_warehouse

# Smoothing: shrink each level's effect as if it had this many extra rows with zero residual.
PRIOR_ROWS = 3
RIDGE = 1e-3


@dataclass(frozen=True)
class AdditiveModel:
    """Fitted model with ``weights`` per SQL feature and an ``effects`` lookup table per factor."""

    intercept: float
    weights: dict[str, float]
    effects: dict[str, DataFrame]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Factor levels unseen in training have zero effect."""
        columns = df.columns
        for factor, level_stats in self.effects.items():
            effect = (
                f"coalesce(excess / (support + {PRIOR_ROWS}), 0) AS {factor}_effect"
            )
            df = lookup_join(df, level_stats, factor).selectExpr(
                "* EXCEPT (excess, support)", effect
            )
        terms = [
            f"{double_literal(weight)} * ({term})"
            for term, weight in self.weights.items()
        ]
        prediction = " + ".join([double_literal(self.intercept), *terms])
        return df.selectExpr(*columns, f"{prediction} AS prediction")


def fit_additive(
    train_df: DataFrame,
    label: str,
    factors: Sequence[str],
    features: Sequence[str],
    default: float,
) -> AdditiveModel:
    """Fit a model for ``label``. With no training rows, it always predicts ``default``.

    Factors are fitted sequentially, each on the residuals of the previous ones. A regression is
    then fitted on the effects and features. It uses leave-one-out effects, since target leakage
    would otherwise make it overfit rare levels.
    """
    df = train_df.selectExpr("*", f"CAST({label} AS double) AS label")
    mean, has_variance = df.selectExpr("avg(label)", "min(label) < max(label)").first()
    if not has_variance:
        return AdditiveModel(default if mean is None else mean, {}, {})

    df = df.selectExpr("*", f"label - {double_literal(mean)} AS residual")
    effects = {}
    for factor in factors:
        level_stats = summarize(
            df, [factor], "sum(residual) AS excess", "count(*) AS support"
        )
        effects[factor] = save(level_stats)
        leave_one_out_effect = f"(excess - residual) / (support - 1 + {PRIOR_ROWS})"
        df = lookup_join(df, effects[factor], factor).selectExpr(
            "* EXCEPT (residual, excess, support)",
            f"{leave_one_out_effect} AS {factor}_effect",
            f"residual - {leave_one_out_effect} AS residual",
        )
    terms = [*(f"{factor}_effect" for factor in factors), *features]
    vector = array_to_vector(expr(f"array({', '.join(terms)})")).alias("features")
    model = LinearRegression(solver="normal", regParam=RIDGE).fit(
        df.select("label", vector)
    )
    return AdditiveModel(model.intercept, dict(zip(terms, model.coefficients)), effects)


def report_errors(
    predictions: DataFrame,
    name: str,
    error_expr: str,
    baseline_error_expr: str,
    root: str | None,
) -> DataFrame:
    """Checkpoint predictions and report the model and baseline errors under ``name``."""
    checkpointed, metrics = checkpoint_with_metrics(
        predictions,
        f"{error_expr} AS error",
        f"{baseline_error_expr} AS baseline_error",
    )
    with output_warehouse(predictions.sparkSession, root).run("evaluate model") as run:
        run.report(name, metrics)
    return checkpointed
