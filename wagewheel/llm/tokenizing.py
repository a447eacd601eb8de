"""Tokenize documents with a pretrained tokenizer and split the token ids into pieces."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from wagewheel.llm.tasks import Batches, chunk_batches, configure_executors
from wagewheel.llm.words import sanitize_text

TOKEN_IDS_TYPE = pa.list_(pa.uint32())
CHUNK_BYTES = 3 << 20
REMEMBERED_BYTES = 40 << 20
WORDS_PER_TEXT = 64
WORDS_PER_CALL = 2048
WORD_SEPARATOR = " ^ "


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, eos_id: int, longest: int
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split it if it exceeds ``longest`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``ids`` (little-endian uint32). Null or empty text yields only the EOS token.
    Duplicate rows each produce their own pieces, and other columns are ignored. ``tokenizer_file``
    is a ``tokenizers`` JSON file; it is broadcast, so it only needs to exist on the driver.
    """
    spark = docs.sparkSession
    configure_executors(spark)
    definition_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    piece_schema = StructType.fromDDL("piece int, start long, length long, ids binary")

    def tokenize_partition(batches: Batches) -> Batches:
        encoder = _get_encoder(definition_broadcast.value)
        for batch in chunk_batches(batches, "text", CHUNK_BYTES):
            ids, doc_offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, doc_offsets[1:], eos_id).astype("<u4", copy=False)
            doc_offsets = doc_offsets + np.arange(len(doc_offsets))
            doc_idx = np.repeat(
                np.arange(len(batch)), -(-np.diff(doc_offsets) // longest)
            )
            piece_idx = np.arange(len(doc_idx)) - np.searchsorted(doc_idx, doc_idx)
            piece_offsets = np.r_[doc_offsets[doc_idx] + piece_idx * longest, len(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * longest,
                    "length": np.diff(piece_offsets),
                    "ids": [
                        piece.tobytes() for piece in np.split(ids, piece_offsets[1:-1])
                    ],
                }
            )

    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    return texts.mapInArrow(
        tokenize_partition, StructType([docs.schema["doc_id"], *piece_schema])
    )


class Encoder:
    """A tokenizer wrapper that caches token ids per word if the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " Two  words,\t. 1 2\n\r\v\fit 's "
        self._divider, probe_ids, *per_word_ids = self._afresh(
            [WORD_SEPARATOR, probe, *probe.split()]
        ).to_pylist()
        self._drops_space = (
            probe_ids == sum(per_word_ids, []) and len(self._divider) == 1
        )
        self._remembered: list[tuple[pa.Array, pa.ListArray]] = []
        self._room = REMEMBERED_BYTES

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._drops_space:
            encoded = self._afresh(texts.to_pylist())
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.take(word_lists.offsets).to_numpy(),
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Look up each word's token ids in the cache, encoding any misses.

        Nothing is evicted when the cache is full, since words seen first tend to be frequent.
        """
        all_cached_words = pa.chunked_array(
            [cached_words for cached_words, _ in self._remembered], words.type
        )
        matches = pc.index_in(all_cached_words, words).combine_chunks()
        positions = [matches.drop_null().to_numpy()]
        ids = []
        for cached_words, cached_ids in self._remembered:
            ids.append(cached_ids.filter(matches[: len(cached_words)].is_valid()))
            matches = matches[len(cached_words) :]
        positions.append(np.delete(np.arange(len(words)), positions[0]))
        misses = words.take(positions[1])
        miss_batches = (
            misses[start : start + WORDS_PER_CALL]
            for start in range(0, len(misses) + 1, WORDS_PER_CALL)
        )
        ids.append(
            pa.concat_arrays(
                [self._new_words(batch.to_pylist()) for batch in miss_batches]
            )
        )
        if len(misses) and misses.nbytes + ids[-1].nbytes <= self._room:
            self._remembered.append((misses, ids[-1]))
            self._room -= max(misses.nbytes + ids[-1].nbytes, REMEMBERED_BYTES // 256)
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(positions)))

    def _new_words(self, words: list[str]) -> pa.ListArray:
        """Join words with a separator, encode them together, and split on the separator token.

        This is much faster than encoding each word individually, which is the fallback if a word
        contains the separator.
        """
        texts = (
            WORD_SEPARATOR.join([*batch, ""])
            for batch in batched(words, WORDS_PER_TEXT)
        )
        ids = self._afresh(texts).values.to_numpy()
        separator_idx = np.flatnonzero(ids == self._divider[0])
        if len(separator_idx) != len(words):
            return self._afresh(words)
        return pa.ListArray.from_arrays(
            np.r_[0, separator_idx - np.arange(len(separator_idx))],
            np.delete(ids, separator_idx),
        )

    def _afresh(self, texts: Iterable[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return the worker's encoder, single-threaded by default. Its cache persists across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
