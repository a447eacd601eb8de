"""Row numbering and exact quantiles without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from wagewheel.operators.grouping import summarize
from wagewheel.operators.joins import lookup_join
from wagewheel.session import checkpoint_with_metrics

# Number of low bits that monotonically_increasing_id uses for the row offset within a partition.
ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], id_col: str
) -> DataFrame:
    """Number rows consecutively from 1 by ``order_by``, which must have no ties.

    The rows are range-partitioned, and each partition is sorted and numbered independently.
    """
    return add_sequential_ids(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by), id_col
    )


def add_sequential_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Add consecutive ids from 1 in the current row order, collecting only partition sizes.

    Checkpointing fixes the row order, so a retried task assigns the same ids.
    """
    with_ids = df.selectExpr("*", "monotonically_increasing_id() AS _place")
    indexed, metrics = checkpoint_with_metrics(with_ids, "max(_place) AS last")
    if not (metrics["last"] or 0) >> ROW_OFFSET_BITS:
        return indexed.selectExpr("* EXCEPT (_place)", f"_place + 1 AS {id_col}")
    partition_id = f"CAST(shiftright(_place, {ROW_OFFSET_BITS}) AS int)"
    partition_sizes = dict(summarize(indexed, [partition_id], "count(*)").collect())
    offsets = [1]
    for index in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    offset = f"from_json('{offsets}', 'array<bigint>')[{partition_id}]"
    return indexed.selectExpr(
        "*", f"{offset} + _place % {1 << ROW_OFFSET_BITS} AS {id_col}"
    ).drop("_place")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    bucket_bits: int = 20,
) -> DataFrame:
    """Compute exact named quantiles of an integer column per group, with linear interpolation.

    A histogram first locates the buckets containing the target ranks, and only those are sorted.
    Regardless of group size, a task processes either a group's buckets or one bucket's distinct
    values (at most ``2 ** bucket_bits``). Nulls are ignored, and all-null groups are omitted.
    """
    group_cols = ", ".join(keys)
    ranks = {
        name: f"{quantile!r}BD * (_size - 1)" for name, quantile in quantiles.items()
    }
    bucketed = df.filter(f"{value_col} IS NOT NULL").selectExpr(
        *keys, value_col, f"shiftright({value_col}, {bucket_bits}) AS _bucket"
    )

    histogram = summarize(bucketed, [*keys, "_bucket"], "count(*) AS _rows").selectExpr(
        "*",
        f"sum(_rows) OVER (PARTITION BY {group_cols} ORDER BY _bucket) - _rows AS _before",
        f"sum(_rows) OVER (PARTITION BY {group_cols}) AS _size",
    )
    contains_target_rank = " OR ".join(
        f"({rank} > _before - 1 AND {rank} < _before + _rows)"
        for rank in ranks.values()
    )
    target_buckets = histogram.filter(contains_target_rank).drop("_rows")

    candidates = lookup_join(bucketed, target_buckets, *keys, "_bucket", how="inner")
    ranked = summarize(candidates, candidates.columns, "count(*) AS _rows").selectExpr(
        "*",
        f"_before + sum(_rows) OVER (PARTITION BY {group_cols}, _bucket ORDER BY {value_col}) AS _end",
    )

    def quantile_expr(rank: str) -> str:
        low = f"min({value_col}) FILTER (WHERE _end > floor({rank}))"
        high = f"min({value_col}) FILTER (WHERE _end > ceil({rank}))"
        return f"{low} + ({high} - {low}) * CAST(max({rank} - floor({rank})) AS double)"

    return summarize(
        ranked,
        keys,
        *(f"{quantile_expr(rank)} AS {name}" for name, rank in ranks.items()),
    )
