"""FracMinHash text sketches (Irber et al., 2022).

A sketch keeps every shingle hash in the lowest ``fraction`` of the hash range. Sketch size grows
with text length, so short and long texts are sampled at the same rate and containment can be
estimated directly. The sketch of several texts is the union of their sketches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_union,
    arrow_udf,
    concat,
    explode,
    greatest,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
)
from xxhash import xxh3_64_intdigest

from wagewheel.llm.tables import materialize_with_row_id
from wagewheel.llm.tasks import iter_chunk_slices, configure_executors, find_run_starts
from wagewheel.llm.words import let, sanitize_text
from wagewheel.operators.grouping import summarize
from wagewheel.operators.joins import lookup_join

CHUNK_BYTES = 2 << 20
# The first multiplier of the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Sketcher:
    """Builds and compares sketches, which are sorted arrays of distinct 64-bit hashes.

    A text with no hash under the threshold falls back to its minimum hash, so sketches are never
    empty and different short texts remain distinguishable. Null text is treated as empty, and
    all texts without words have the same sketch. Case and whitespace are normalized.
    """

    fraction: float = 1 / 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the fraction must be in (0, 1], and shingles need a word at least"
            )

    @property
    def threshold(self) -> int:
        """The maximum hash value to retain. Hashes are signed."""
        return int(self.fraction * 2**64) - 2**63 - 1

    def sketch(self, text: Column | str) -> Column:
        configure_executors(SparkSession.active())

        @arrow_udf("array<long>")
        def compute_sketches(texts: pa.Array) -> pa.Array:
            chunks = (
                texts[chunk_slice]
                for chunk_slice in iter_chunk_slices(texts, CHUNK_BYTES)
            )
            return pa.concat_arrays([self._sketches(chunk) for chunk in chunks])

        return compute_sketches(sanitize_text(text))

    def merge(self, *sketches: Column | str) -> Column:
        """Return the union of the sketches, downsampling any built with a larger fraction."""
        return let(concat(*sketches), self._retained)

    def fingerprint_documents(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``sketch`` column, computed from each row's full ``text``."""
        return docs.withColumn("sketch", self.sketch("text"))

    def containment_in_corpus(self, docs: DataFrame, corpus: DataFrame) -> DataFrame:
        """Estimate the fraction of each document's shingles that occur in ``corpus``.

        Returns ``doc_id``, ``containment`` and ``sampled`` for every row, including duplicates.
        ``sampled`` is the number of hashes under the threshold; 0 means the text is too short to
        be detected inside a longer one. The merged corpus sketch stays a distributed table of
        hashes, so it can be any size. An empty corpus gives a containment of 0.
        """
        hashes = explode(self.sketch("text")).alias("hash")
        corpus_hashes = corpus.select(hashes).distinct().withColumn("found", lit(True))
        doc_sketches = materialize_with_row_id(
            self.fingerprint_documents(docs).select("doc_id", "sketch")
        )
        doc_hashes = doc_sketches.selectExpr(
            "row_id", "doc_id", "explode(sketch) AS hash"
        )
        containment_expr = "count(found) / count(*) AS containment"
        sampled_expr = f"count_if(hash <= {self.threshold}) AS sampled"
        joined = lookup_join(doc_hashes, corpus_hashes, "hash")
        return summarize(
            joined, ["row_id", "doc_id"], containment_expr, sampled_expr
        ).drop("row_id")

    def _sketches(self, texts: pa.Array) -> pa.ListArray:
        text_idx, hashes = _hash_shingles(texts, self.shingle_words)
        thresholds = np.maximum(
            np.minimum.reduceat(hashes, find_run_starts(text_idx)), self.threshold
        )
        sample_idx = np.flatnonzero(hashes <= thresholds[text_idx])
        sample_idx = sample_idx[np.lexsort((hashes[sample_idx], text_idx[sample_idx]))]
        sample_idx = sample_idx[
            np.r_[
                True,
                (np.diff(hashes[sample_idx]) != 0)
                | (np.diff(text_idx[sample_idx]) != 0),
            ]
        ]
        return pa.ListArray.from_arrays(
            np.r_[find_run_starts(text_idx[sample_idx]), len(sample_idx)],
            hashes[sample_idx],
        )

    def _retained(self, hashes: Column) -> Column:
        def filter_hashes(threshold: Column) -> Column:
            return sort_array(
                array_distinct(F.filter(hashes, lambda value: value <= threshold))
            )

        return let(greatest(array_min(hashes), lit(self.threshold)), filter_hashes)


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``, given their sketches.

    A query with no hash under the threshold never matches a reference that has one.
    """
    return size(array_intersect(query, reference)) / size(query)


def resemblance(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles from their sketches."""
    return size(array_intersect(left, right)) / size(array_union(left, right))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a string with 16 lowercase hexadecimal digits per hash."""
    return lower(array_join(transform(sketch, lambda h: lpad(F.hex(h), 16, "0")), ""))


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's text index and hash. A text under ``width`` words is one shingle."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.utf8_lower(texts))
    )
    encoded = word_lists.flatten().dictionary_encode()
    text_offsets = word_lists.offsets.to_numpy()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    padded = np.insert(word_hashes, np.repeat(text_offsets[1:], width - 1), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = (
            hashes ^ (hashes >> 29) ^ padded[offset : offset + len(hashes)]
        ) * HASH_MULTIPLIER
    shingle_counts = np.maximum(np.diff(text_offsets) - width + 1, 1)
    text_idx = np.repeat(np.arange(len(texts)), shingle_counts)
    skipped_windows = (
        text_offsets[:-1]
        + np.arange(len(texts)) * (width - 1)
        - (np.cumsum(shingle_counts) - shingle_counts)
    )
    return text_idx, hashes[np.arange(len(text_idx)) + skipped_windows[text_idx]].view(
        np.int64
    )
