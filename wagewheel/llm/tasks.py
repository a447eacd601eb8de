"""Helpers that bound the memory usage of Python code in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from wagewheel.session import ship_package

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6_000_000

Batches = Iterator[pa.RecordBatch]


def configure_executors(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size.

    Spark's default limit suits narrow rows but uses hundreds of megabytes per core on documents.
    A user-configured limit is left unchanged.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)


def chunk_batches(batches: Batches, column: str, chunk_bytes: int) -> Batches:
    """Split each batch into chunks by applying ``iter_chunk_slices`` to ``column``."""
    for batch in batches:
        yield from (
            batch[chunk_slice]
            for chunk_slice in iter_chunk_slices(batch[column], chunk_bytes)
        )


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts, each exceeding ``chunk_bytes`` by at most one text.

    Releases unused Arrow memory after the last slice, because workers are reused across tasks.
    """
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    for start, stop in pairwise([*find_run_starts(chunk_ids).tolist(), len(texts)]):
        yield slice(start, stop)
    pa.default_memory_pool().release_unused()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_single_row_list(values: pa.Array) -> pa.ListArray:
    """Wrap ``values`` in a list array with a single row."""
    return pa.ListArray.from_arrays([0, len(values)], values)
