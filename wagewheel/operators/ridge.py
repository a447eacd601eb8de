"""Ridge regression on two crossed factors with any number of levels.

The second factor is eliminated exactly. That leaves one equation per level of the first, solved by
preconditioned conjugate gradients in the form of Chronopoulos and Gear (1989), which needs one
pass per iteration. The solver is matrix-free and keeps all vectors in DataFrames.

The cells, one per observed pair of levels, are partitioned by the second factor once. If the
vector is small enough to broadcast, that partitioning is reused and each iteration shuffles only
partial sums per level of the first factor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from wagewheel.functions.numbers import double_literal
from wagewheel.operators.grouping import summarize
from wagewheel.operators.joins import BROADCAST_BYTES, BYTES_PER_ENTRY, lookup_join
from wagewheel.session import checkpoint_with_metrics, save

MAX_ITERATIONS = 1000
CELLS_PER_TASK = 1_000_000
OTHER_FACTOR_WINDOW = "OVER (PARTITION BY other)"


def fit_crossed_effects(
    df: DataFrame,
    factor: str,
    nuisance: str,
    target: str,
    penalty: float,
    tolerance: float,
) -> tuple[DataFrame, float]:
    """Fit ``target = mean + factor effect + nuisance effect`` with an L2 penalty on the effects.

    Returns a DataFrame of ``row_count``, ``target_sum`` and ``effect`` per level of ``factor``,
    and the overall mean. Every effect is within ``tolerance`` of the exact solution: the matrix is
    diagonally dominant, so the largest residual relative to its row sum bounds every error.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    cells, cell_metrics = checkpoint_with_metrics(
        summarize(
            df,
            [f"{factor} AS level", f"unhex(md5({nuisance})) AS other"],
            "count(*) AS n",
            f"sum({target}) AS y",
        ),
        "coalesce(sum(y) / sum(n), 0) AS mean",
        "count(*) AS cells",
        keep=save,
    )
    mean = double_literal(cell_metrics["mean"])
    penalty = double_literal(penalty)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, cell_metrics["cells"] // CELLS_PER_TASK)
    levels, level_metrics = checkpoint_with_metrics(
        summarize(
            cells.dropna(subset="level"), ["level"], "sum(y) AS target_sum"
        ).withColumn("code", monotonically_increasing_id()),
        "count(*) AS levels",
        keep=save,
    )
    encoded_cells = lookup_join(cells, levels, "level").select(
        "code", "other", "n", "y"
    )
    # Cells with a null second factor are independent and must not share an effect.
    weighted_cells = encoded_cells.repartition(num_partitions, "other").selectExpr(
        "*",
        f"IF(other IS NULL, NULL, sum(n) {OTHER_FACTOR_WINDOW} + {penalty}) AS other_weight",
        f"sum(y - n * {mean}) {OTHER_FACTOR_WINDOW} AS other_excess",
    )
    weighted_cells = weighted_cells.filter("code IS NOT NULL").persist()
    try:
        # Spark reuses a cached DataFrame's partitioning only once the cache is materialized.
        weighted_cells.count()
        state = summarize(
            weighted_cells,
            ["code"],
            "sum(n) AS row_count",
            f"{penalty} + sum(n - n / other_weight * n) AS diagonal",
            f"{penalty} * (1 + sum(n / other_weight)) AS row_sum",
            f"sum(y - n * {mean} - n * other_excess / other_weight) AS residual",
        ).selectExpr("*", "0D AS effect", "0D AS direction", "0D AS pushed")
        can_broadcast = level_metrics["levels"] * BYTES_PER_ENTRY <= BROADCAST_BYTES
        solution = _solve_effects(
            save(state), weighted_cells, penalty, tolerance, can_broadcast
        )
    finally:
        weighted_cells.unpersist()
    output_columns = f"level AS {factor}", "row_count", "target_sum", "effect"
    return (
        levels.join(solution, "code").selectExpr(*output_columns),
        cell_metrics["mean"],
    )


def _solve_effects(
    state: DataFrame, cells: DataFrame, penalty: str, tolerance: float, broadcast: bool
) -> DataFrame:
    prev_norm, prev_alpha = float("inf"), 1.0
    for _ in range(MAX_ITERATIONS):
        state, metrics = checkpoint_with_metrics(
            _with_matrix_product(state, cells, penalty, broadcast),
            "sum(residual * scaled) AS norm",
            "sum(product * scaled) AS curvature",
            "coalesce(max(abs(residual) / row_sum), 0) AS error_bound",
            keep=save,
        )
        if metrics["error_bound"] <= tolerance:
            return state
        beta = metrics["norm"] / prev_norm
        alpha = metrics["norm"] / (
            metrics["curvature"] - beta * metrics["norm"] / prev_alpha
        )
        state = _update_solver_state(state, double_literal(beta), double_literal(alpha))
        prev_norm, prev_alpha = metrics["norm"], alpha
    raise ArithmeticError(
        f"effects are not within {tolerance} after {MAX_ITERATIONS} steps"
    )


def _with_matrix_product(
    state: DataFrame, cells: DataFrame, penalty: str, broadcast: bool
) -> DataFrame:
    """Add the preconditioned residual, ``scaled``, and its matrix-vector ``product``."""
    state = state.selectExpr("*", "residual / diagonal AS scaled")
    vector = state.select("code", "scaled")
    absorbed = lookup_join(
        cells, F.broadcast(vector) if broadcast else vector, "code"
    ).selectExpr(
        "code", "n", f"sum(n * scaled) {OTHER_FACTOR_WINDOW} / other_weight AS absorbed"
    )
    absorbed_by_level = summarize(absorbed, ["code"], "sum(n * absorbed) AS back")
    return state.join(absorbed_by_level.hint("merge"), "code").selectExpr(
        "* EXCEPT (back)", f"(row_count + {penalty}) * scaled - back AS product"
    )


def _update_solver_state(state: DataFrame, beta: str, alpha: str) -> DataFrame:
    direction = f"(scaled + {beta} * direction)"
    matvec = f"(product + {beta} * pushed)"
    return state.selectExpr(
        *("code", "row_count", "diagonal", "row_sum"),
        f"residual - {alpha} * {matvec} AS residual",
        f"effect + {alpha} * {direction} AS effect",
        f"{direction} AS direction",
        f"{matvec} AS pushed",
    )
