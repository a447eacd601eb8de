import pytest
from pyspark.sql.functions import lit

from tests.llm.prose import generate_text, words
from wagewheel.llm.sketches import Sketcher, sketch_to_hex, containment, resemblance


def shingles(text):
    tokens = text.split()
    return {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}


def compare_sketches(spark, sketcher, *pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    sketches_df = df.select(
        sketcher.sketch("a").alias("a"), sketcher.sketch("b").alias("b")
    )
    return list(
        map(
            tuple,
            sketches_df.select(containment("a", "b"), resemblance("a", "b")).collect(),
        )
    )


def test_estimates_approximate_exact_containment_and_resemblance(spark):
    tokens = words(60_000, 1)
    overlapping_text = " ".join(tokens[100:1600] + words(1500, 2))
    full_text = " ".join(tokens)
    overlap = len(shingles(overlapping_text) & shingles(full_text))
    expected = overlap / len(shingles(overlapping_text)), overlap / len(
        shingles(overlapping_text) | shingles(full_text)
    )
    assert compare_sketches(
        spark, Sketcher(fraction=1), (overlapping_text, full_text)
    ) == [pytest.approx(expected)]
    assert compare_sketches(spark, Sketcher(), (overlapping_text, full_text)) == [
        pytest.approx(expected, rel=0.15)
    ]
    assert (
        compare_sketches(spark, Sketcher(), (" ".join(tokens[:200]), full_text))[0][0]
        == 1
    )


def test_repeated_shingles_count_once(spark):
    assert compare_sketches(
        spark, Sketcher(fraction=1), ("a b " * 50, "a b a b a b c")
    ) == [(1, 2 / 3)]


def test_sketches_keep_hashes_below_threshold_and_merge(spark):
    coarse = Sketcher(fraction=1 / 16)
    full = Sketcher(fraction=1)
    df = spark.createDataFrame(
        [(generate_text(3000, 1), generate_text(500, 2))], "a string, b string"
    )
    all_hashes, a, b, merged, hex_sketch = df.select(
        full.sketch("a"),
        coarse.sketch("a"),
        coarse.sketch("b"),
        coarse.merge(full.sketch("a"), coarse.sketch("b")),
        sketch_to_hex(coarse.sketch("a")),
    ).first()
    assert a == [value for value in all_hashes if value + 2**63 < 2**60]
    assert merged == sorted({*a, *b})
    assert hex_sketch == "".join(f"{value % 2**64:016x}" for value in a)


def test_short_and_empty_texts_match_only_if_equal_after_normalization(spark):
    pairs = (None, " "), ("Two  words", "two\nwords")
    pairs += ("one", "other"), ("", "one"), ("ab c", "a bc")
    assert compare_sketches(spark, Sketcher(), *pairs) == [
        (1, 1),
        (1, 1),
        (0, 0),
        (0, 0),
        (0, 0),
    ]


def test_containment_in_corpus(documents):
    corpus_df = documents(
        [
            (1, generate_text(2000, 1)),
            (2, generate_text(2000, 2)),
            (2, generate_text(2000, 2)),
        ]
    )
    combined_text = f"{generate_text(900, 1)} {generate_text(900, 2)}"
    docs_df = documents(
        [
            (1, combined_text),
            (1, combined_text),
            (2, generate_text(900, 3)),
            (None, None),
        ]
    )
    result_df = Sketcher().containment_in_corpus(
        docs_df.withColumn("sketch", lit(1)), corpus_df
    )
    scores = sorted((row.containment, row.doc_id or 0) for row in result_df.collect())
    assert scores == [(0, 0), (0, 2), *[(pytest.approx(1, abs=0.02), 1)] * 2]
    assert Sketcher().containment_in_corpus(documents([]), corpus_df).collect() == []
    assert (
        Sketcher()
        .containment_in_corpus(docs_df, documents([]))
        .filter("containment > 0")
        .isEmpty()
    )


def test_excerpt_is_detected_unless_no_shingles_are_sampled(documents):
    tokens = words(1000, 1)
    excerpts_df = documents(
        [(i, " ".join(tokens[i : i + 10])) for i in range(0, 1000, 10)]
    )
    result_df = Sketcher().containment_in_corpus(
        excerpts_df, documents([(1, " ".join(tokens))])
    )
    outcomes = {(row.sampled > 0, row.containment) for row in result_df.collect()}
    assert outcomes == {(True, 1), (False, 0)}
