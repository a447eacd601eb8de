"""Pack document pieces into training sequences without splitting them further."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from wagewheel.llm import bin_completion
from wagewheel.llm.tables import materialize_with_row_id, unnest_columns, nest_columns
from wagewheel.llm.tasks import configure_executors
from wagewheel.operators.grouping import summarize
from wagewheel.operators.joins import lookup_join

TASKS_PER_CORE = 8


def pack_pieces(
    pieces: DataFrame, capacity: int, lot_size: int = 16_384, max_steps: int = 2_000_000
) -> DataFrame:
    """Bin-pack pieces into sequences of size ``capacity``, adding ``sequence_id`` and ``offset``.

    Pieces are hashed into buckets of about ``lot_size`` rows, so each bucket reflects the corpus's
    length distribution regardless of sources and duplicates. Each bucket is packed by bin
    completion within ``max_steps`` search steps, leaving at most one sequence half full or less.

    Every row is assigned exactly once, including duplicates, and offsets are contiguous from 0.
    All input columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are
    replaced. Empty input produces empty output. Raises ``ValueError`` if any ``length`` is null or
    not between 1 and ``capacity``.
    """
    configure_executors(pieces.sparkSession)
    indexed_pieces = materialize_with_row_id(
        nest_columns(pieces, length=col("length").cast("long"))
    )
    has_valid_length = col("length").between(1, capacity)
    total_count, valid_count = indexed_pieces.agg(
        count("*"), count_if(has_valid_length)
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
        )
    num_buckets = max(1, -(-total_count // lot_size))

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("length", "ascending"), ("row_id", "ascending")])
        bins = bin_completion.pack(bucket["length"].to_pylist(), capacity, max_steps)
        bin_ids = np.repeat(
            np.arange(len(bins)), [len(bin_items) for bin_items in bins]
        )
        lengths = np.concatenate(bins)
        cumulative_offsets = np.cumsum(lengths) - lengths
        offsets = (
            cumulative_offsets - cumulative_offsets[np.searchsorted(bin_ids, bin_ids)]
        )
        length_order = np.argsort(lengths, kind="stable")
        sequence_ids = bin_ids[length_order] * num_buckets + bucket["lot"][0].as_py()
        return pa.table(
            {
                "row_id": bucket["row_id"],
                "sequence_id": sequence_ids,
                "offset": offsets[length_order],
            }
        )

    bucketed = indexed_pieces.selectExpr(
        "row_id", "length", f"pmod(xxhash64(row_id), {num_buckets}) AS lot"
    )
    # Buckets are small but CPU-intensive, so keep Spark from coalescing the partitions by size.
    num_partitions = min(
        num_buckets,
        TASKS_PER_CORE * indexed_pieces.sparkSession.sparkContext.defaultParallelism,
    )
    grouped = bucketed.repartition(num_partitions, "lot").groupBy("lot")
    assignments = grouped.applyInArrow(
        pack_bucket, "row_id long, sequence_id long, offset long"
    )
    return unnest_columns(
        lookup_join(indexed_pieces, assignments, "row_id"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    pieces_expr = "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    return summarize(packed, ["sequence_id"], pieces_expr).selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )
