import math
import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.prose import generate_text
from wagewheel.llm import queries, sql
from wagewheel.llm.language_model import ClassModel
from wagewheel.llm.word_classes import exchange

WORD_CLASSES = (
    "the a this".split(),
    "cat dog owl fox hen".split(),
    "sees bites likes hears".split(),
)


def generate_sentence(seed):
    rng = random.Random(seed)
    return " ".join(
        rng.choice(WORD_CLASSES[class_index]) for class_index in (0, 1, 2, 0, 1)
    )


def compute_expected_scores(train_texts, texts, classes, width):
    """Yield reference class trigram scores, computed per token from a word-to-class mapping."""

    def tokenize(text):
        return [*(word.decode() for word in (text or "").encode().lower().split()), ""]

    def get_trigrams(text):
        class_ids = [0, 0, *(classes.get(token, 1) for token in tokenize(text))]
        return list(zip(class_ids, class_ids[1:], class_ids[2:]))

    token_counts = Counter(token for text in train_texts for token in tokenize(text))
    class_counts = Counter({1: 0.5})
    for token, count in token_counts.items():
        class_counts[classes[token]] += count + 0.5
    ngrams = [
        trigram[start:]
        for text in train_texts
        for trigram in get_trigrams(text)
        for start in (0, 1)
    ]
    ngram_counts = Counter(ngrams)
    context_counts = Counter(ngram[:-1] for ngram in ngrams)
    for text in texts:
        log_prob = 0
        for token, trigram in zip(tokenize(text), get_trigrams(text)):
            prob = class_counts[trigram[2]] / class_counts.total()
            for ngram in (trigram[1:], trigram):
                prob = (ngram_counts[ngram] + 4 * width * prob) / (
                    context_counts[ngram[:-1]] + 4 * width
                )
            log_prob += math.log10(
                prob * (token_counts[token] + 0.5) / class_counts[trigram[2]]
            )
        yield log_prob


def test_sample_scores_match_sql_and_beat_unigram_baseline_on_held_out_texts(
    spark, sample
):
    rows = sorted(queries.language_scores(spark, sample).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1) for row in rows
    )
    connection = duckdb.connect()
    connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
    connection.register("folds", pa.table(list(zip(*rows))[:2], ["doc_id", "held_out"]))
    expected = sorted(connection.sql(sql.UNIGRAM_SCORES).fetchall())
    assert np.allclose(
        [(row.doc_id, *row[2:6]) for row in rows], expected, rtol=1e-10, atol=0
    )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.95


@pytest.mark.parametrize("head_words", [0, 40, 10_000])
def test_scores_match_reference_implementation(documents, head_words):
    train_texts = [
        *(generate_text(60, seed) for seed in range(40)),
        None,
        " ",
        "Twice É",
        "Twice É",
    ]
    texts = [*train_texts[-6:], "\tunheard  of\x0bba ", generate_text(30_000, 99)]
    model = ClassModel.fit(
        documents(enumerate(train_texts)), 4, core_words=15, head_words=head_words
    )
    classes = {row.word: row.word_class for row in model.lexicon.table.collect()}
    scored = model.score(
        documents(enumerate(texts)).withColumn("classes", lit(1))
    ).collect()
    expected = list(compute_expected_scores(train_texts, texts, classes, width=6))
    assert [row.score for row in sorted(scored)] == pytest.approx(expected)


def test_classes_match_parts_of_speech_for_core_and_rare_words(documents):
    texts = [generate_sentence(seed) for seed in range(400)] + [
        "a yak sees the cat",
        "the yak bites a dog",
    ]
    model = ClassModel.fit(documents(enumerate(texts)), classes=3, core_words=12)
    classes = {row.word: row.word_class for row in model.lexicon.table.collect()}
    assert sorted(
        sorted({classes[word] for word in words}) for words in WORD_CLASSES
    ) == [[2], [3], [4]]
    assert classes["yak"] == classes["cat"]
    eval_df = documents([(1, "the owl hears a hen"), (None, "owl the a hen hears")])
    perplexity = {row.doc_id: row.perplexity for row in model.score(eval_df).collect()}
    assert 3 * perplexity[1] < perplexity[None]


def test_exchange_clustering_reaches_local_optimum():
    tokens = np.random.default_rng(0).zipf(1.3, 3000) % 14
    bigrams = np.zeros((14, 14))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)

    def log_likelihood(assignment):
        bigram_counts = Counter(
            zip(np.roll(assignment[tokens], 1), assignment[tokens])
        ).values()
        class_counts = Counter(assignment[tokens]).values()
        return sum(n * math.log(n) for n in bigram_counts) - 2 * sum(
            n * math.log(n) for n in class_counts
        )

    assignment, _ = exchange(bigrams, 3)
    candidates = (
        np.where(np.arange(14) == n, target, assignment)
        for n in range(2, 14)
        for target in (2, 3, 4)
    )
    assert max(map(log_likelihood, candidates)) == pytest.approx(
        log_likelihood(assignment)
    )


def test_full_vocabulary_converges_regardless_of_partitioning(documents):
    rng = np.random.default_rng(0)
    texts = [[f"w{word_id}" for word_id in rng.zipf(1.3, 40) % 150] for _ in range(30)]
    docs = documents(enumerate(map(" ".join, texts)))
    tables = (
        ClassModel.fit(docs.coalesce(n), 4, core_words=3).lexicon.table for n in (1, 3)
    )
    classes, partitioned_classes = (
        {row.word: row.word_class for row in table.collect()} for table in tables
    )
    assert classes == partitioned_classes
    tokens = [word for text in texts for word in (*text, "")]

    def log_likelihood(assignment):
        class_ids = [assignment[word] for word in tokens]
        bigram_counts = Counter(zip([0, *class_ids], class_ids)).values()
        class_counts = Counter(class_ids).values()
        return sum(n * math.log(n) for n in bigram_counts) - 2 * sum(
            n * math.log(n) for n in class_counts
        )

    movable_words = [word for word, class_id in classes.items() if class_id >= 2]
    best_scores = [
        max(log_likelihood(classes | {word: target}) for target in range(2, 6))
        for word in movable_words
    ]
    assert sum(best_scores) - len(best_scores) * log_likelihood(classes) <= 1e-4 * len(
        tokens
    )


def test_empty_input(documents):
    model = ClassModel.fit(documents([]))
    assert model.score(documents([])).collect() == []
    row = model.score(documents([(1, "one")])).first()
    assert row[1:5] == (2, 0, 0, pytest.approx(2 * math.log10(0.5)))
