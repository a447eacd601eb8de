"""Score texts with a class-based n-gram model (Brown et al., 1992).

    P(word | history) = P(class | classes of the history) * P(word | class)

Texts are split on ASCII whitespace, with A-Z lowercased and one end token per text. Emission
probabilities add 0.5 to the count of every word and of a single unknown word, which belongs to the
rare class. Transition probabilities of each order are smoothed towards the next lower order, down
to the unigram model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wagewheel.llm import word_classes
from wagewheel.llm.tables import materialize_with_row_id, materialize
from wagewheel.llm.tasks import Batches, chunk_batches, configure_executors
from wagewheel.llm.word_classes import END_CLASS, FIXED_CLASSES, RARE_CLASS
from wagewheel.llm.words import sanitize_text
from wagewheel.operators.grouping import summarize
from wagewheel.operators.joins import lookup_join

SMOOTHING_COUNT = 0.5
# A history's own counts outweigh the lower-order prior once it has this many counts per class.
PRIOR_COUNTS_PER_CLASS = 4
MAX_CELLS = 1 << 22
CHUNK_TOKENS = 1 << 20
ENCODED_SCHEMA = "classes binary, n_known long, log_counts double, pending array<struct<place:int,word:string>>"


@dataclass(frozen=True)
class Lexicon:
    """The full vocabulary (``table``) and a bounded broadcast of its top words (``head``)."""

    table: DataFrame
    head: Broadcast

    @classmethod
    def of(cls, table: DataFrame, head_words: int) -> Lexicon:
        """Build a lexicon, broadcasting the most frequent words of up to 64 bytes.

        The frequency cutoff is chosen so that at most ``head_words`` words are broadcast.
        """
        short_words = table.filter("octet_length(word) <= 64")
        band_expr = "CAST(8 * log2(count) AS int)"
        min_band, cumulative_words = 1 << 30, 0
        for band, num_words in sorted(
            summarize(short_words, [band_expr], "count(*)").collect(), reverse=True
        ):
            cumulative_words += num_words
            min_band = band if cumulative_words <= head_words else min_band
        head = (
            short_words.filter(f"{band_expr} >= {min_band}").toArrow().combine_chunks()
        )
        return cls(table, table.sparkSession.sparkContext.broadcast(head))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each row as ``doc_id``, ``classes``, ``patches``, ``n_known`` and ``log_counts``.

        ``classes`` has one byte per token. Tasks look up tokens in the broadcast ``head`` first.
        The remaining tokens are joined with the full table and returned as ``patches`` to
        ``classes``, each encoded as position * 256 + class.
        """
        head_broadcast = self.head

        def encode_batches(batches: Batches) -> Batches:
            head = head_broadcast.value
            classes = np.r_[head["word_class"].to_numpy(), RARE_CLASS].astype(np.uint8)
            log_counts = np.log10(np.r_[head["count"].to_numpy(), 0] + SMOOTHING_COUNT)
            for batch, tokens in word_classes.tokenize_batches(batches):
                words = tokens.flatten()
                offsets = tokens.offsets.to_numpy()
                head_indices = (
                    pc.index_in(words, head["word"]).fill_null(len(head)).to_numpy()
                )
                miss_indices = np.flatnonzero(head_indices == len(head)).astype(
                    np.int32
                )
                miss_offsets = np.searchsorted(miss_indices, offsets)
                positions = miss_indices - np.repeat(
                    offsets[:-1], np.diff(miss_offsets)
                )
                pending = pc.make_struct(
                    positions, words.take(miss_indices), field_names=["place", "word"]
                )
                classes_by_doc = np.split(classes[head_indices], offsets[1:-1])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "classes": [
                            doc_classes.tobytes() for doc_classes in classes_by_doc
                        ],
                        "n_known": np.diff(offsets) - np.diff(miss_offsets),
                        "log_counts": np.add.reduceat(
                            log_counts[head_indices], offsets[:-1]
                        ),
                        "pending": pa.ListArray.from_arrays(miss_offsets, pending),
                    }
                )

        schema = StructType(
            [docs.schema["doc_id"], *StructType.fromDDL(ENCODED_SCHEMA)]
        )
        texts = docs.select("doc_id", sanitize_text("text").alias("text"))
        encoded = materialize_with_row_id(texts.mapInArrow(encode_batches, schema))
        pending = encoded.selectExpr("row_id", "inline(pending)")
        tail_matches = summarize(
            lookup_join(pending, self.table, "word", how="inner"),
            ["row_id"],
            "count(*) AS n_found",
            f"sum(CAST(log10(count / {SMOOTHING_COUNT}D + 1) AS decimal(18, 14))) AS log_gains",
            "collect_list(place * 256L + word_class)"
            f" FILTER (WHERE word_class != {RARE_CLASS}) AS patches",
        )
        return lookup_join(
            encoded.drop("pending"), materialize(tail_matches), "row_id"
        ).selectExpr(
            "doc_id",
            "classes",
            "coalesce(patches, array()) AS patches",
            "n_known + coalesce(n_found, 0) AS n_known",
            "log_counts + coalesce(CAST(log_gains AS double), 0) AS log_counts",
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted class n-gram model. Null texts are treated as empty, and duplicate rows all count.

    For each class n-gram, ``log_factors`` holds log10(transition probability / total count of the
    last class). A model fitted on no texts contains only the end token and the unknown word.
    """

    lexicon: Lexicon
    log_factors: np.ndarray
    train_tokens: int
    train_types: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classes: int = 32,
        order: int = 3,
        core_words: int = 1024,
        min_count: int = 2,
        head_words: int = 600_000,
    ) -> ClassModel:
        """Fit on the full ``text`` of every row. See ``cluster_words`` for class assignment.

        ``head_words`` limits the broadcast size and doesn't affect results.
        """
        total_classes = FIXED_CLASSES + classes
        if (
            min(classes, order) < 1
            or total_classes > 256
            or max(total_classes**order, core_words**2) > MAX_CELLS
        ):
            raise ValueError(
                f"use 1 to 254 classes, and tables of {MAX_CELLS} cells at most"
            )
        configure_executors(docs.sparkSession)
        texts = docs.select(sanitize_text("text").alias("text"))
        vocabulary = word_classes.cluster_words(texts, classes, core_words, min_count)
        lexicon = Lexicon.of(vocabulary, head_words)
        token_counts, type_counts = np.zeros((2, total_classes), np.int64)
        for class_id, *totals in summarize(
            vocabulary, ["word_class"], "sum(count)", "count(*)"
        ).collect():
            token_counts[class_id], type_counts[class_id] = totals
        shape = (total_classes,) * order

        def iter_cells(batches: Batches) -> Iterator[tuple[np.ndarray, int]]:
            return (
                (cell_indices, 1)
                for _, cell_indices, _ in _iter_class_ngrams(batches, shape)
            )

        encoded = lexicon.encode(docs).select("classes", "patches")
        ngram_counts = word_classes.count_cells(encoded, iter_cells, shape)
        class_totals = token_counts + SMOOTHING_COUNT * type_counts
        class_totals[RARE_CLASS] += SMOOTHING_COUNT
        class_totals[END_CLASS] = token_counts[END_CLASS] + SMOOTHING_COUNT
        return cls(
            lexicon,
            _compute_log_factors(ngram_counts, class_totals),
            int(token_counts.sum()),
            int(type_counts.sum()),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of ``docs``, ignoring columns other than ``doc_id`` and ``text``.

        ``n_tokens`` includes the end token, and ``n_known`` counts the tokens seen in training.
        ``score`` is the text's log10 probability and ``perplexity`` is its per-token perplexity.
        ``base_score`` is the log10 probability under the unigram model with the same smoothing.
        """
        log_factors = self.log_factors

        def add_transition_scores(batches: Batches) -> Batches:
            for batch, cell_indices, offsets in _iter_class_ngrams(
                batches, log_factors.shape
            ):
                factor_sums = np.add.reduceat(
                    log_factors.ravel()[cell_indices], offsets[:-1]
                )
                batch = batch.drop_columns(["classes", "patches"])
                yield batch.append_column("n_tokens", np.diff(offsets)).append_column(
                    "factors", factor_sums
                )

        encoded = self.lexicon.encode(docs)
        added_fields = StructType.fromDDL("n_tokens long, factors double")
        schema = StructType([*encoded.drop("classes", "patches").schema, *added_fields])
        log_total = math.log10(
            self.train_tokens + SMOOTHING_COUNT * (self.train_types + 1)
        )
        return encoded.mapInArrow(add_transition_scores, schema).selectExpr(
            "doc_id",
            "n_tokens",
            "n_known",
            f"log_counts - n_tokens * {log_total!r}D AS base_score",
            "log_counts + factors AS score",
            "pow(10, -(log_counts + factors) / n_tokens) AS perplexity",
        )


def _iter_class_ngrams(
    batches: Batches, shape: tuple[int, ...]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield chunks of encoded rows with each token's flat n-gram index and the document offsets.

    Each document's initial history is padded with the end class, which is 0.
    """
    for batch in chunk_batches(batches, "classes", CHUNK_TOKENS):
        encoded_docs = batch["classes"].to_pylist()
        offsets = np.cumsum([0, *map(len, encoded_docs)])
        classes = np.frombuffer(b"".join(encoded_docs), np.uint8).astype(np.int32)
        patch_positions, patch_classes = np.divmod(
            batch["patches"].flatten().to_numpy(), 256
        )
        classes[
            patch_positions + np.repeat(offsets[:-1], batch["patches"].value_lengths())
        ] = patch_classes
        cell_indices = classes.copy()
        for lag in range(1, len(shape)):
            classes = np.roll(classes, 1)
            classes[offsets[:-1]] = END_CLASS
            cell_indices += classes * shape[0] ** lag
        yield batch, cell_indices, offsets


def _compute_log_factors(
    ngram_counts: np.ndarray, class_totals: np.ndarray
) -> np.ndarray:
    prior = PRIOR_COUNTS_PER_CLASS * len(class_totals)
    transitions = class_totals / class_totals.sum()
    for num_summed_axes in reversed(range(ngram_counts.ndim - 1)):
        counts = ngram_counts.sum(axis=tuple(range(num_summed_axes)))
        transitions = (counts + prior * transitions) / (
            counts.sum(axis=-1, keepdims=True) + prior
        )
    return np.log10(
        np.divide(
            transitions,
            class_totals,
            out=np.ones(ngram_counts.shape),
            where=class_totals > 0,
        )
    )
