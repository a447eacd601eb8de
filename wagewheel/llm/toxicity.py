"""Toxicity scoring and toxic span detection with a word-level conditional random field (CRF).

The CRF needs word-level tags, but labels are per document. Spark therefore first selects cues:
words, prefixes and suffixes that are significantly overrepresented in toxic documents. Words that
match a cue in a toxic document are tagged toxic, the CRF is trained on those tags, and logistic
regression maps its marginals to a document-level probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    log,
    xxhash64,
)

from wagewheel.llm.crf import HASH_MULTIPLIER, Tagger, Words
from wagewheel.llm.tables import materialize, unnest_columns, nest_columns
from wagewheel.llm.tasks import (
    Batches,
    chunk_batches,
    iter_chunk_slices,
    configure_executors,
)
from wagewheel.llm.words import sanitize_text, shingle_hashes
from wagewheel.operators.grouping import union_by_name, summarize

CHUNK_BYTES = 1 << 20
# A cue must be at least this many times more frequent in toxic documents than in clean ones.
MIN_CUE_LIFT = 20
MAX_LABELS = 1_000_000
NUM_SIGNALS = 3
ASSESSMENT_SCHEMA = "struct<score:double,spans:array<struct<start:long,end:long>>,signals:array<double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Scores whole documents for toxicity using only their text.

    Null and empty texts have no spans and score like any text without a cue. A model trained
    without toxic labels scores everything near 0. Empty input gives empty output, and duplicate
    rows are preserved.
    """

    tagger: Tagger
    curve: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        docs_per_label: int = 8_000,
        tagger_characters: int = 6_000_000,
    ) -> ToxicityModel:
        """Train on ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the matching texts in ``docs``.

        The training sample is bounded: cue selection and logistic regression use at most
        ``docs_per_label`` documents per label, and the CRF uses whole texts from that sample, up to
        ``tagger_characters`` in total. Null labels and ids are ignored, and a document with
        conflicting labels is treated as toxic.
        """
        if not 0 < docs_per_label <= MAX_LABELS:
            raise ValueError(f"docs_per_label must be from 1 to {MAX_LABELS}")
        configure_executors(docs.sparkSession)
        sample, label_counts = _sample_labelled_docs(docs, labels, docs_per_label)
        tagger = _fit_tagger(sample, _find_cues(sample), tagger_characters)
        assessment = cls(tagger, np.zeros(NUM_SIGNALS + 1))._assessment(
            docs.sparkSession
        )
        training_data = sample.select(
            "toxic", assessment["signals"].alias("signals"), "draw"
        ).toArrow()
        training_data = training_data.sort_by("draw")
        signals = np.array(training_data["signals"].to_pylist()).reshape(
            -1, NUM_SIGNALS
        )
        return cls(
            tagger,
            _fit_logistic_regression(
                signals, training_data["toxic"].to_numpy(), label_counts
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1 and the ``spans`` of words with toxic probability above 0.5.

        Spans have a ``start`` and an exclusive ``end`` in code points. Existing ``score`` and
        ``spans`` columns are replaced; all other columns are preserved.
        """
        assessed = nest_columns(docs, assessment=self._assessment(docs.sparkSession))
        return unnest_columns(assessed.select("row", "assessment.*"), "score", "spans")

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return docs.filter(self._assessment(docs.sparkSession)["score"] < threshold)

    def _assessment(self, spark: SparkSession) -> Column:
        configure_executors(spark)

        @arrow_udf(ASSESSMENT_SCHEMA)
        def assess(texts: pa.Array) -> pa.Array:
            chunks = (
                texts[chunk_slice].to_pylist()
                for chunk_slice in iter_chunk_slices(texts, CHUNK_BYTES)
            )
            return pa.concat_arrays([self._assess(Words(chunk)) for chunk in chunks])

        return assess(sanitize_text("text"))

    def _assess(self, words: Words) -> pa.StructArray:
        marginals = self.tagger.marginals(words)
        signals = _compute_signals(words, marginals)
        signal_lists = pa.ListArray.from_arrays(
            np.arange(words.texts + 1) * NUM_SIGNALS, signals.ravel()
        )
        score = _sigmoid(self.curve[0] + (signals * self.curve[1:]).sum(axis=1))
        fields = {
            "score": score,
            "spans": _extract_spans(words, marginals > 0.5),
            "signals": signal_lists,
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, docs_per_label: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a sample (``toxic``, ``text``, pseudorandom key ``draw``) and the id count per label.

    Near-duplicates usually share their minimum shingle hash and are deduplicated on it. Otherwise,
    every rare word in a heavily duplicated toxic text would be selected as a cue.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = materialize(
        summarize(valid_labels, ["doc_id"], "int(max(boolean(toxic))) AS toxic")
    )
    label_counts = np.array(
        doc_labels.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first()
    )
    strata = (
        doc_labels.filter(f"toxic = {label}").orderBy(xxhash64("doc_id"))
        for label in (0, 1)
    )
    sampled_labels = broadcast(
        union_by_name(*(stratum.limit(docs_per_label) for stratum in strata))
    )
    texts = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        sampled_labels, "doc_id"
    )
    unique_docs = summarize(texts, ["doc_id", "toxic"], "min(text) AS text")
    keyed_docs = unique_docs.withColumn(
        "draw", xxhash64("toxic", array_min(shingle_hashes("text", 5)))
    )
    return (
        materialize(summarize(keyed_docs, ["draw", "toxic"], "min(text) AS text")),
        label_counts,
    )


def _find_cues(sample: DataFrame) -> DataFrame:
    """Select the spelling features that pass a likelihood-ratio test and have high lift."""
    partial_counts = sample.mapInArrow(
        _count_feature_occurrences,
        "feature long, uses long, toxic long, toxic_docs long",
    )
    sum_exprs = (f"sum({name}) AS {name}" for name in ("uses", "toxic", "toxic_docs"))
    counts = materialize(summarize(partial_counts, ["feature"], *sum_exprs))
    total_count, toxic_count = counts.selectExpr("sum(uses)", "sum(toxic)").first()
    if not toxic_count or toxic_count == total_count:
        return counts.limit(0)
    base_rate = toxic_count / total_count
    toxic_rate = col("toxic") / col("uses")
    log_likelihood_ratio = col("uses") * (
        toxic_rate * log(toxic_rate / base_rate)
        + coalesce((1 - toxic_rate) * log((1 - toxic_rate) / (1 - base_rate)), lit(0))
    )
    has_high_lift = (
        toxic_rate * (1 - base_rate) >= MIN_CUE_LIFT * (1 - toxic_rate) * base_rate
    )
    # Correct for multiple comparisons: the threshold rises with the number of features tested.
    is_significant = log_likelihood_ratio >= math.log(counts.count())
    return counts.filter(has_high_lift & is_significant & (col("toxic_docs") > 1))


def _count_feature_occurrences(batches: Batches) -> Batches:
    """Yield partial counts, counting each feature once per distinct word per document."""
    for batch in chunk_batches(batches, "text", CHUNK_BYTES):
        words = Words(batch["text"].to_pylist())
        features = list(words.spelling_features())
        text_idx = words.text.astype(np.uint64)
        _, unique_word_idx = np.unique(
            features[-1] * HASH_MULTIPLIER + text_idx, return_index=True
        )
        text_idx = text_idx[unique_word_idx]
        is_toxic = batch["toxic"].to_numpy()[words.text[unique_word_idx]] == 1
        for keys in (keys[unique_word_idx] for keys in features):
            unique_keys, inverse, occurrences = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            _, first_in_doc_idx = np.unique(
                keys[is_toxic] * HASH_MULTIPLIER + text_idx[is_toxic], return_index=True
            )
            counts = {
                "feature": unique_keys.view(np.int64),
                "uses": occurrences,
                "toxic": np.bincount(inverse[is_toxic], minlength=len(unique_keys)),
                "toxic_docs": np.bincount(
                    inverse[is_toxic][first_in_doc_idx], minlength=len(unique_keys)
                ),
            }
            yield pa.record_batch(counts).filter(unique_keys != 0)


def _fit_tagger(sample: DataFrame, cues: DataFrame, max_chars: int) -> Tagger:
    """Train the CRF on whole texts chosen in ``draw`` order, with half of ``max_chars`` per label."""
    remaining_chars = [max_chars // 2] * 2
    sample_keys = []
    for sample_key, label, text_length in sorted(
        sample.selectExpr("draw", "toxic", "length(text)").collect()
    ):
        if text_length < remaining_chars[label]:
            remaining_chars[label] -= text_length + 1
            sample_keys.append(f"{sample_key}L")
    training_data = (
        sample.filter(f"draw IN ({', '.join(sample_keys) or 'NULL'})")
        .toArrow()
        .sort_by("draw")
    )
    texts = training_data["text"].combine_chunks()
    labels = training_data["toxic"].to_numpy()
    cue_keys = cues.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)

    def tag_chunk(chunk_slice: slice) -> tuple[Words, np.ndarray]:
        words = Words(texts[chunk_slice].to_pylist())
        has_cue = np.any(
            [np.isin(keys, cue_keys) for keys in words.spelling_features()], axis=0
        )
        return words, has_cue & (labels[chunk_slice][words.text] == 1)

    return Tagger.fit(
        [*map(tag_chunk, iter_chunk_slices(texts, CHUNK_BYTES // 4))]
        or [tag_chunk(slice(0))]
    )


def _compute_signals(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Compute each text's maximum marginal and log-scaled soft count and density of toxic words.

    Marginals are squared so that small probabilities on a long text's clean words don't accumulate.
    """
    max_marginals = np.zeros(words.texts)
    np.maximum.at(max_marginals, words.text, marginals)
    soft_counts = np.bincount(words.text, marginals**2, words.texts)
    density_pct = (
        100 * soft_counts / (np.bincount(words.text, minlength=words.texts) + 10)
    )
    return np.column_stack(
        [max_marginals, np.log1p(soft_counts), np.log1p(density_pct)]
    )


def _extract_spans(words: Words, is_toxic: np.ndarray) -> pa.ListArray:
    continues_span = is_toxic[1:] & is_toxic[:-1] & (words.text[1:] == words.text[:-1])
    first_idx = np.flatnonzero(is_toxic & ~np.r_[False, continues_span])
    last_idx = np.flatnonzero(is_toxic & ~np.r_[continues_span, False])
    ends = words.start[last_idx] + words.length[last_idx]
    spans = pa.StructArray.from_arrays([words.start[first_idx], ends], ["start", "end"])
    offsets = np.searchsorted(words.text[first_idx], np.arange(words.texts + 1))
    return pa.ListArray.from_arrays(offsets, spans)


def _fit_logistic_regression(
    signals: np.ndarray, labels: np.ndarray, label_counts: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method, reweighted to the original class balance."""
    if not labels.any():
        return np.r_[-20.0, np.zeros(NUM_SIGNALS)]
    sample_weight = label_counts[labels] / np.bincount(labels)[labels]
    sample_weight /= sample_weight.mean()
    design = np.column_stack([np.ones(len(labels)), signals])
    coefficients = np.zeros(NUM_SIGNALS + 1)
    ridge = np.diag([0.01] + [0.3] * NUM_SIGNALS)
    for _ in range(30):
        probs = _sigmoid(design @ coefficients)
        gradient = design.T @ (sample_weight * (labels - probs)) - ridge @ coefficients
        hessian = (design.T * (sample_weight * probs * (1 - probs))) @ design + ridge
        coefficients += np.linalg.solve(hessian, gradient)
    return coefficients


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
