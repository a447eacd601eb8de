"""Word classes by exchange clustering (Kneser and Ney, 1993; Martin, Liermann and Ney, 1998).

Classes are initialized by running sequential exchange on a bounded bigram count matrix of the most
frequent words. Each distributed sweep then finds every word's best move given the classes of all
its neighbours and recounts the transitions, until the likelihood converges. All counts cover the
full corpus. Bigrams stay distributed; only class assignments and proposed moves, a few bytes per
word, are held on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, lit, pmod, xxhash64

from wagewheel.llm.tables import materialize_with_row_id, materialize
from wagewheel.llm.tasks import Batches, chunk_batches, find_run_starts
from wagewheel.llm.word_pairs import (
    BATCH_COUNTS_SCHEMA,
    count_words_and_pairs,
    group_pairs_by_word,
    read_pairs,
)
from wagewheel.operators.grouping import summarize

# Words are never empty, so the empty string is a safe end-of-text marker.
END_TOKEN = ""
END_CLASS, RARE_CLASS, FIXED_CLASSES = 0, 1, 2
CHUNK_BYTES = 6 << 20
# Limits one sequential exchange on a small matrix, not the distributed sweeps over all words.
MAX_SWEEPS = 12
RANDOM_STARTS = 2
# Converged when the total predicted gain of all best moves is at most this many nats per token.
CONVERGENCE_TOLERANCE = 1e-4
# Gains below this value, in nats, may be rounding errors.
MIN_GAIN = 1e-3
NUMBERING_GROUPS = 4096
MOVE_DTYPE = np.dtype([("word", np.uint32), ("to", np.uint8), ("gain", np.float32)])


def tokenize_batches(batches: Batches) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
    """Yield size-bounded batches with each ``text`` as ASCII-lowercased words plus an end token."""
    for batch in chunk_batches(batches, "text", CHUNK_BYTES):
        texts = pc.ascii_lower(batch["text"].cast(pa.string()).fill_null(""))
        terminated_texts = pc.binary_join_element_wise(texts, END_TOKEN, " ")
        yield batch, pc.ascii_split_whitespace(
            pc.ascii_ltrim_whitespace(terminated_texts)
        )


def count_cells(
    df: DataFrame,
    iter_cell_counts: Callable[
        [Batches], Iterator[tuple[np.ndarray, np.ndarray | int]]
    ],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the (flat indices, counts) pairs from ``iter_cell_counts`` into an array of ``shape``."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(shape, np.int64).ravel()
        for cells, increments in iter_cell_counts(batches):
            np.add.at(counts, cells, increments)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = df.mapInArrow(count_partition, "cell long, count long")
    cell_counts = materialize(
        summarize(partial_counts, ["cell"], "sum(count) AS count")
    ).toArrow()
    totals = np.zeros(shape)
    totals.flat[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return totals


def cluster_words(
    texts: DataFrame, num_classes: int, num_core_words: int, min_count: int
) -> DataFrame:
    """Cluster the words in ``texts`` and return each ``word`` with its ``count`` and ``word_class``.

    In addition to the ``num_classes`` learned classes, one class is reserved for the end token and
    one for words that occur fewer than ``min_count`` times.
    """
    batch_counts = materialize_with_row_id(
        texts.mapInArrow(_count_batches, BATCH_COUNTS_SCHEMA)
    )
    vocabulary = _build_vocabulary(batch_counts, min_count)
    max_word_id, num_tokens = vocabulary.selectExpr(
        "nvl(max(number), 0)", "nvl(sum(count), 0)"
    ).first()
    pairs = group_pairs_by_word(batch_counts, vocabulary, RARE_CLASS, num_tokens)
    frequent_words = vocabulary.filter(col("number") >= FIXED_CLASSES)
    top_words = (
        frequent_words.orderBy(desc("count"), "word")
        .select("number")
        .take(num_core_words)
    )
    core_ids = [END_CLASS, RARE_CLASS, *(row.number for row in top_words)]
    matrix_idx = np.full(max_word_id + FIXED_CLASSES, RARE_CLASS, np.uint16)
    matrix_idx[core_ids] = np.arange(len(core_ids))
    core_classes, transitions = exchange(
        _count_transitions(pairs, matrix_idx, len(core_ids)), num_classes
    )
    assignments = core_classes.astype(np.uint8)[matrix_idx]
    moves = _find_best_moves(pairs, assignments, transitions)
    assignments[moves["word"]] = moves["to"]
    assignments = _run_distributed_exchange(
        pairs, assignments, len(transitions), max(num_core_words, 1)
    )
    assignments_broadcast = texts.sparkSession.sparkContext.broadcast(assignments)

    @arrow_udf("long")
    def get_word_class(word_ids: pa.Array) -> pa.Array:
        return pa.array(assignments_broadcast.value[word_ids.to_numpy()], pa.int64())

    return materialize(
        vocabulary.select("word", "count", get_word_class("number").alias("word_class"))
    )


def exchange(bigrams: np.ndarray, num_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedily move each word to the class that maximizes the class-bigram likelihood.

    Words are ordered by descending frequency, after the fixed entries. Returns the class
    assignments and class transition counts. Greedy moves can stall in a local optimum, so this
    keeps the best of several initializations: one with the top words in their own classes, and
    the others random.
    """
    width = FIXED_CLASSES + num_classes
    word_idx = np.arange(len(bigrams))
    random_assignments = np.random.default_rng(0).integers(
        FIXED_CLASSES, width, (RANDOM_STARTS, len(word_idx))
    )
    initializations = [
        np.minimum(word_idx, width - 1),
        *np.where(word_idx < FIXED_CLASSES, word_idx, random_assignments),
    ]
    results = (
        _run_exchange(bigrams, assignments, width) for assignments in initializations
    )
    return max(results, key=lambda result: _log_likelihood(result[1]))


def _log_likelihood(transitions: np.ndarray) -> float:
    return (
        _xlogx_delta(0, transitions).sum()
        - 2 * _xlogx_delta(0, transitions.sum(axis=1)).sum()
    )


def _run_exchange(
    bigrams: np.ndarray, assignments: np.ndarray, width: int, fixed: int = FIXED_CLASSES
) -> tuple[np.ndarray, np.ndarray]:
    one_hot = np.eye(width)[assignments]
    transitions = one_hot.T @ bigrams @ one_hot
    word_counts = bigrams.sum(axis=1)
    class_counts = transitions.sum(axis=1)

    def update_counts(class_id: int, sign: int) -> None:
        transitions[class_id] += sign * outgoing
        transitions[:, class_id] += sign * incoming
        transitions[class_id, class_id] += sign * self_loops
        class_counts[class_id] += sign * word_counts[word]

    for _ in range(MAX_SWEEPS):
        previous_assignments = assignments.copy()
        for word in range(fixed, len(bigrams)):
            current_class, self_loops = assignments[word], bigrams[word, word]
            outgoing = np.bincount(assignments, bigrams[word], width)
            incoming = np.bincount(assignments, bigrams[:, word], width)
            outgoing[current_class] -= self_loops
            incoming[current_class] -= self_loops
            update_counts(current_class, -1)
            diagonal = transitions.diagonal()
            gain = _xlogx_delta(transitions, outgoing).sum(axis=1) + _xlogx_delta(
                transitions.T, incoming
            ).sum(axis=1)
            gain += _xlogx_delta(
                diagonal, outgoing + incoming + self_loops
            ) - 2 * _xlogx_delta(class_counts, word_counts[word])
            gain -= _xlogx_delta(diagonal, outgoing) + _xlogx_delta(diagonal, incoming)
            best_class = FIXED_CLASSES + gain[FIXED_CLASSES:].argmax()
            assignments[word] = (
                best_class if gain[best_class] > gain[current_class] else current_class
            )
            update_counts(assignments[word], 1)
        if np.array_equal(assignments, previous_assignments):
            break
    return assignments, transitions


def _xlogx_delta(counts: np.ndarray | int, increments: np.ndarray) -> np.ndarray:
    """Return the change in n log n from adding ``increments`` to the integer ``counts``."""
    new_counts = counts + increments
    return new_counts * np.log(np.maximum(new_counts, 1)) - counts * np.log(
        np.maximum(counts, 1)
    )


def _count_batches(batches: Batches) -> Batches:
    return (
        count_words_and_pairs(tokens.flatten())
        for _, tokens in tokenize_batches(batches)
    )


def _build_vocabulary(batch_counts: DataFrame, min_count: int) -> DataFrame:
    """Return each ``word`` with its ``count`` and an id (``number``) independent of partitioning.

    The end token and rare words use their class as their id. The other ids are nearly contiguous.
    """
    word_counts = summarize(
        batch_counts.selectExpr("inline(words)"), ["word"], "sum(count) AS count"
    )
    bucketed = word_counts.withColumn(
        "part", pmod(xxhash64("word"), lit(NUMBERING_GROUPS))
    )
    rank_expr = "row_number() OVER (PARTITION BY part ORDER BY count DESC, word) - 1L"
    word_id_expr = (
        f"CASE WHEN word = '{END_TOKEN}' THEN {END_CLASS}"
        f" WHEN count < {min_count} THEN {RARE_CLASS}"
        f" ELSE ({rank_expr}) * {NUMBERING_GROUPS} + part + {FIXED_CLASSES} END AS number"
    )
    return materialize(bucketed.selectExpr("word", "count", word_id_expr))


def _run_distributed_exchange(
    pairs: DataFrame, assignments: np.ndarray, width: int, num_sequential: int
) -> np.ndarray:
    """Run exchange sweeps over all words until the predicted gain is within tolerance.

    Parallel moves can conflict, so the ``num_sequential`` highest-gain words are moved last, one at
    a time. If a sweep does not exceed a quarter of the parallel moves' predicted gain, it is
    retried with a random half of them deferred. Sequential moves always improve the likelihood, so
    every sweep makes progress.
    """
    transitions = _count_transitions(pairs, assignments, width)
    rng = np.random.default_rng(0)
    while True:
        moves = _find_best_moves(pairs, assignments, transitions)
        if moves["gain"].sum(dtype=float) <= CONVERGENCE_TOLERANCE * transitions.sum():
            return assignments
        sequential_words = moves["word"][:num_sequential]
        parallel_moves = moves[num_sequential:]
        while True:
            new_assignments, new_transitions = _apply_moves(
                pairs, assignments, width, parallel_moves, sequential_words
            )
            actual_gain = _log_likelihood(new_transitions) - _log_likelihood(
                transitions
            )
            if (
                not len(parallel_moves)
                or actual_gain > parallel_moves["gain"].sum(dtype=float) / 4
            ):
                break
            parallel_moves = parallel_moves[rng.random(len(parallel_moves)) < 0.5]
        assignments = new_assignments
        transitions = new_transitions


def _apply_moves(
    pairs: DataFrame,
    assignments: np.ndarray,
    width: int,
    moves: np.ndarray,
    sequential_words: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``moves``, run exchange on ``sequential_words``, and return assignments and transitions."""
    new_assignments = assignments.copy()
    new_assignments[moves["word"]] = moves["to"]
    matrix_idx = new_assignments.astype(np.uint16)
    matrix_idx[sequential_words] = width + np.arange(len(sequential_words))
    bigrams = _count_transitions(pairs, matrix_idx, width + len(sequential_words))
    local_assignments, transitions = _run_exchange(
        bigrams,
        np.r_[np.arange(width), new_assignments[sequential_words]],
        width,
        fixed=width,
    )
    new_assignments[sequential_words] = local_assignments[width:]
    return new_assignments, transitions


def _count_transitions(
    pairs: DataFrame, assignments: np.ndarray, width: int
) -> np.ndarray:
    """Return the class transition count matrix for the given word-to-class ``assignments``."""
    assignments_broadcast = pairs.sparkSession.sparkContext.broadcast(assignments)

    def iter_cell_counts(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        classes = assignments_broadcast.value
        for batch in batches:
            for words, neighbours, counts in map(read_pairs, batch["after"]):
                yield classes[words].astype(np.int64) * width + classes[
                    neighbours
                ], counts

    transitions = count_cells(pairs.select("after"), iter_cell_counts, (width, width))
    assignments_broadcast.destroy()
    return transitions


def _find_best_moves(
    pairs: DataFrame, assignments: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return each word's best move with all other words held fixed, sorted by descending gain.

    Frequent words still in the rare class always move; others need a gain above ``MIN_GAIN``.
    """
    assignments_broadcast = pairs.sparkSession.sparkContext.broadcast(assignments)
    width = len(transitions)

    def count_neighbours(
        packed_pairs: pa.BinaryScalar,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word ids, per-class neighbour counts without self-loops, and self-loop counts."""
        words, neighbours, counts = read_pairs(packed_pairs)
        starts = find_run_starts(words)
        cells = np.repeat(
            np.arange(len(starts)) * (width + 1), np.diff(starts, append=len(words))
        )
        cells += np.where(
            words == neighbours,
            np.int16(width),
            assignments_broadcast.value[neighbours],
        )
        neighbour_counts = np.bincount(
            cells, counts, len(starts) * (width + 1)
        ).reshape(-1, width + 1)
        return words[starts], neighbour_counts[:, :width], neighbour_counts[:, width]

    def propose_moves(batches: Batches) -> Batches:
        for batch in batches:
            packed_moves = []
            for packed_neighbours in zip(batch["after"], batch["before"]):
                (words, outgoing, self_loops), (_, incoming, _) = map(
                    count_neighbours, packed_neighbours
                )
                current_classes = assignments_broadcast.value[words]
                row_idx = np.arange(len(words))
                gains = _compute_move_gains(
                    transitions, current_classes, outgoing, incoming, self_loops
                )
                best_classes = FIXED_CLASSES + gains[:, FIXED_CLASSES:].argmax(axis=1)
                gain = gains[row_idx, best_classes] - gains[row_idx, current_classes]
                should_move = (words >= FIXED_CLASSES) & (
                    (gain > MIN_GAIN) | (current_classes == RARE_CLASS)
                )
                packed_moves.append(
                    np.rec.fromarrays([words, best_classes, gain], MOVE_DTYPE)[
                        should_move
                    ].tobytes()
                )
            yield pa.record_batch({"moves": packed_moves})

    proposals = pairs.mapInArrow(propose_moves, "moves binary")
    moves = np.frombuffer(
        b"".join(row.moves for row in proposals.collect()), MOVE_DTYPE
    )
    assignments_broadcast.destroy()
    return moves[np.lexsort((moves["word"], -moves["gain"]))]


def _compute_move_gains(
    transitions: np.ndarray,
    current_classes: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute the exact gain of adding each word to each class after removal from its current one.

    Words with the same neighbour count for a class share one computation. A correction is then
    applied for transitions between a word's current class and its neighbours' classes, because
    removing the word changes those counts.
    """
    class_counts = transitions.sum(axis=1)
    word_counts = outgoing.sum(axis=1) + self_loops
    row_idx = np.arange(len(current_classes))
    unique_counts, inverse = np.unique(word_counts, return_inverse=True)
    gains = -2 * _xlogx_delta(class_counts, unique_counts[:, None])[inverse]
    for neighbour_counts, class_transitions in zip(
        [*outgoing.T, *incoming.T], [*transitions.T, *transitions]
    ):
        words = np.flatnonzero(neighbour_counts)
        unique_counts, inverse = np.unique(neighbour_counts[words], return_inverse=True)
        gains[words] += _xlogx_delta(class_transitions, unique_counts[:, None])[inverse]

    within_class = outgoing + incoming + self_loops[:, None]
    words, dst = np.nonzero(
        (within_class > 0) & (np.arange(len(transitions)) != current_classes[:, None])
    )
    src = current_classes[words]
    word_to_dst = outgoing[words, dst]
    dst_to_word = incoming[words, dst]
    src_to_dst = transitions[src, dst]
    dst_to_src = transitions[dst, src]
    diagonal = transitions[dst, dst]
    removal_delta = _xlogx_delta(src_to_dst - word_to_dst, word_to_dst) + _xlogx_delta(
        dst_to_src - dst_to_word, dst_to_word
    )
    correction = (
        removal_delta
        + _xlogx_delta(diagonal, within_class[words, dst])
        - _xlogx_delta(diagonal, word_to_dst)
        - _xlogx_delta(diagonal, dst_to_word)
    )
    correction -= _xlogx_delta(
        src_to_dst - word_to_dst + incoming[words, src], word_to_dst
    )
    correction -= _xlogx_delta(
        dst_to_src - dst_to_word + outgoing[words, src], dst_to_word
    )
    gains[words, dst] += correction
    within_current = within_class[row_idx, current_classes]
    gains[row_idx, current_classes] = np.bincount(
        words, removal_delta, len(current_classes)
    ) - 2 * _xlogx_delta(class_counts[current_classes] - word_counts, word_counts)
    gains[row_idx, current_classes] += _xlogx_delta(
        transitions[current_classes, current_classes] - within_current, within_current
    )
    return gains
