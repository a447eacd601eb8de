"""All insults in these tests are fictional."""

import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.prose import generate_text
from wagewheel.llm import queries
from wagewheel.llm.crf import forward_backward
from wagewheel.llm.toxicity import ToxicityModel

INSULTS = ("grumpkin", "snarlwort", "vile blargh")
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [(n, generate_text(60, n)) for n in range(300)]
    texts += [
        (n, f"{generate_text(30, n)} {INSULTS[n % 3]} {generate_text(30, -n * 7)}")
        for n in range(300, 360)
    ]
    labels = [(n, int(n >= 300)) for n in range(360)] + [
        (300, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    texts += [texts[0], (2, None), (None, "x")]
    docs_df = spark.createDataFrame(texts, "doc_id long, text string")
    return ToxicityModel.fit(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))


@pytest.mark.parametrize("coupling", [-3, 0, 2, 12])
def test_forward_backward_matches_brute_force(coupling):
    lengths = [7, 1, 0, 5] * 30
    scores = np.random.default_rng(0).normal(-coupling / 2, 2, sum(lengths))
    expected = []
    for doc_scores in np.split(scores, np.cumsum(lengths)[:-1]):
        tags = np.array(list(product((0, 1), repeat=len(doc_scores))))
        weights = np.exp(
            tags @ doc_scores + coupling * (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        )
        expected.extend(weights @ tags / weights.sum())
    actual = forward_backward(
        scores, np.repeat(np.arange(len(lengths)), lengths), coupling
    )
    assert actual.toxic == pytest.approx(expected)


def test_held_out_accuracy_on_sample_data(spark, sample, sample_rows):
    rows = queries.toxicity_scores(spark, sample).collect()
    assert len(rows) == len(sample_rows("documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    labels = {row["doc_id"]: row["toxic"] for row in sample_rows("labels")}
    false_positive_rate, recall = (
        np.mean(
            [
                row.predicted
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert recall > 0.85 and false_positive_rate < 0.02


def test_spans_locate_toxic_words(model, documents):
    text = f"😀 é {generate_text(20, 1)} GRUMPKIN, {generate_text(20, 2)} vile blargh! {generate_text(200_000, 3)} snarlwort"
    row = model.score(documents([(1, text)])).first()
    assert [text[start:end] for start, end in row.spans] == [
        "GRUMPKIN",
        "vile blargh",
        "snarlwort",
    ]


def test_scoring_and_filtering_handle_edge_case_rows(model, documents):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, generate_text(100_000, 5)),
        *[(4, generate_text(50, 777))] * 2,
    ]
    docs_df = documents([*rows, (5, f"{generate_text(40, 888)} grumpkin")]).withColumn(
        "score", lit("mine")
    )
    scored_df = model.score(docs_df)
    assert scored_df.columns == ["doc_id", "text", "source", "score", "spans"]
    predictions = [(row.score > 0.5, len(row.spans)) for row in scored_df.collect()]
    assert predictions == [(False, 0)] * 6 + [(True, 1)]
    assert model.drop_toxic(docs_df, 0.3).collect() == docs_df.collect()[:-1]
    assert model.score(documents([])).collect() == []


@pytest.mark.parametrize(
    "labels, rejected", [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_fit_with_single_class_or_empty_labels(spark, documents, labels, rejected):
    docs_df = documents([(1, "some words"), (2, None)])
    model = ToxicityModel.fit(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert [row.score > 0.3 for row in model.score(docs_df).collect()] == [rejected] * 2
