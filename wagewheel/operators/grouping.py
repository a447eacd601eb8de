"""Per-key aggregations. All of them combine on the map side, so a hot key shuffles few rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

SALT_BUCKETS = 1024


def summarize(df: DataFrame, keys: Iterable[str], *aggregates: str) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates``, both given as SQL expressions."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, aggregates))


def sum_measures(
    df: DataFrame, keys: Iterable[str], measures: Mapping[str, str]
) -> DataFrame:
    """Sum ``measures`` (column name to result type) per group, using 0 if all values are null."""
    totals = (
        f"CAST(coalesce(sum({name}), 0) AS {dtype}) AS {name}"
        for name, dtype in measures.items()
    )
    return summarize(df, keys, *totals)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def max_row_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return the ``order_by`` columns of the highest-sorting row per ``key``; nulls sort lowest."""
    max_rows = summarize(
        df, [key], f"max(struct({', '.join(order_by)})) AS _best", *aggregates
    )
    return max_rows.selectExpr("*", "_best.*").drop("_best")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``order_by``, ranked from 1 in ``rank_col``.

    Up to ``windowGroupLimitThreshold``, Spark applies the limit in each map task before the
    shuffle. Above it, a salted first pass has the same effect, so no task sorts a whole group.
    """

    def take_top_n(input_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by})"
        return input_df.withColumn(rank_col, expr(rank_expr)).filter(
            f"{rank_col} <= {limit}"
        )

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = df.selectExpr("*", f"pmod(xxhash64(*), {SALT_BUCKETS}) AS _salt")
        df = take_top_n(salted, [*keys, "_salt"]).drop("_salt")
    return take_top_n(df, keys)
