"""Corpus-wide bigram counts, grouped by word and compressed to make repeated passes cheap.

Words are encoded as integer IDs. A bigram key packs the word ID into the high 32 bits and the
neighbour ID into the low 32 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from wagewheel.llm.tables import materialize
from wagewheel.llm.tasks import Batches, to_single_row_list, find_run_starts
from wagewheel.operators.grouping import summarize
from wagewheel.operators.joins import lookup_join

BATCH_COUNTS_SCHEMA = "words array<struct<word:string,count:long>>, pairs binary"
SIDES = "after", "before"
HALF, LOW = 32, (1 << 32) - 1
MIN_BUCKETS = 256
TOKENS_PER_BUCKET = 1 << 21
WORDS_PER_ROW = 4096


def pack(keys: np.ndarray, values: np.ndarray) -> bytes:
    """Compress sorted keys and their values; delta encoding and byte shuffling reduce the size."""
    payload = np.concatenate([keys[:1], np.diff(keys), values], dtype=np.int64)
    return zstandard.compress(payload.view(np.uint8).reshape(-1, 8).T.copy().ravel(), 1)


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    deltas, values = np.stack(byte_planes, axis=1).view(np.int64).reshape(2, -1)
    return deltas.cumsum(), values


def read_pairs(packed: pa.BinaryScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode packed bigrams into word IDs, neighbour IDs and counts, sorted by word ID."""
    keys, counts = unpack(packed.as_py())
    return keys >> HALF, keys & LOW, counts


def count_words_and_pairs(tokens: pa.Array) -> pa.RecordBatch:
    """Return one row of unigram counts (``words``) and packed bigram counts (``pairs``).

    Bigrams are keyed by index into ``words`` and wrap around from the last token to the first.
    """
    encoded = tokens.dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.int64)
    words = pc.make_struct(
        encoded.dictionary, np.bincount(indices), field_names=["word", "count"]
    )
    pairs = np.unique(np.roll(indices, 1) << HALF | indices, return_counts=True)
    return pa.record_batch(
        {"words": to_single_row_list(words), "pairs": [pack(*pairs)]}
    )


def group_pairs_by_word(
    batch_counts: DataFrame, vocabulary: DataFrame, oov_id: int, num_tokens: int
) -> DataFrame:
    """Group bigram counts so that all ``after`` and ``before`` pairs of a word are in one row.

    ``batch_counts`` must be materialized. ``vocabulary`` maps each ``word`` to its ID
    (``number``); many words share the out-of-vocabulary ID ``oov_id``.
    """
    num_buckets = max(MIN_BUCKETS, num_tokens // TOKENS_PER_BUCKET)
    batch_words = batch_counts.selectExpr(
        "row_id", "posexplode(words.word) AS (place, word)"
    )
    matched = lookup_join(
        batch_words, vocabulary.filter(f"number != {oov_id}"), "word", how="inner"
    )
    id_mapping_expr = f"collect_list(place * {1 << HALF}L + number) AS numbers"
    id_mappings = materialize(summarize(matched, ["row_id"], id_mapping_expr))

    def pack_by_bucket(
        words: np.ndarray, neighbours: np.ndarray, counts: np.ndarray
    ) -> dict[int, bytes]:
        keys, counts = _sum_counts_by_key([(words << HALF | neighbours, counts)])
        bucket_ids = ((keys >> HALF) % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(bucket_ids, kind="stable")
        groups = np.split(order, find_run_starts(bucket_ids[order])[1:])
        return {
            int(bucket_ids[group[0]]): pack(keys[group], counts[group])
            for group in groups
        }

    def partition_pairs(batches: Batches) -> Batches:
        for batch in batches:
            for packed, id_mapping in zip(batch["pairs"], batch["numbers"]):
                first, second, counts = read_pairs(packed)
                entries = id_mapping.values.to_numpy()
                word_ids = np.full(first[-1] + 1, oov_id)
                word_ids[entries >> HALF] = entries & LOW
                first, second = word_ids[first], word_ids[second]
                after = pack_by_bucket(first, second, counts)
                before = pack_by_bucket(second, first, counts)
                columns = [list(after), list(after.values()), list(before.values())]
                yield pa.record_batch(columns, ["lot", *SIDES])

    with_ids = batch_counts.drop("words").join(id_mappings.hint("merge"), "row_id")
    bucketed = with_ids.mapInArrow(
        partition_pairs, "lot long, after binary, before binary"
    )
    return materialize(
        bucketed.groupBy("lot").applyInArrow(
            _merge_bucket, "after binary, before binary"
        )
    )


def _merge_bucket(lot: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the partial bigram counts of one bucket.

    Buffers are compacted whenever they double in size, so memory scales with the distinct pairs.
    """
    buffers = {side: [] for side in SIDES}
    for batch in lot:
        for side, partials in buffers.items():
            partials.extend(map(unpack, batch[side].to_pylist()))
            if sum(len(keys) for keys, _ in partials) > 2 * len(partials[0][0]):
                partials[:] = [_sum_counts_by_key(partials)]
    columns = {}
    for side in SIDES:
        keys, counts = _sum_counts_by_key(buffers.pop(side))
        split_points = find_run_starts(keys >> HALF)[WORDS_PER_ROW::WORDS_PER_ROW]
        columns[side] = list(
            map(pack, np.split(keys, split_points), np.split(counts, split_points))
        )
    yield pa.record_batch(columns)


def _sum_counts_by_key(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(keys)
    starts = find_run_starts(keys := keys[order])
    return keys[starts], np.add.reduceat(counts[order], starts)
