import random

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tests.llm.prose import generate_text
from wagewheel.llm import queries
from wagewheel.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_duplicate_groups,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def compute_expected_components(nodes, edges):
    components = {node: node for node in nodes}
    while any(components[a] != components[b] for a, b in edges):
        for a, b in edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def find_pairs_within_radius(fingerprints, radius):
    pairs = ((a, b) for a in fingerprints for b in fingerprints if a < b)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def test_groups_match_brute_force_on_sample_data(spark, sample, sample_rows):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in sample_rows("documents")
    }
    components = compute_expected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(map(tuple, queries.simhash_groups(spark, sample).collect())) == expected
    )


@pytest.mark.parametrize("radius", range(5))
def test_hamming_edges_are_within_radius_and_preserve_components(spark, radius):
    rng, values = random.Random(radius), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]:
        values.add(centre)
        for _ in range(rng.choice((1, 1, 1, 12))):
            bits = rng.sample([0, 1, 30, 31, 32, 33, 61, 62, 63], rng.randint(1, 5))
            values.add(centre ^ sum(1 << bit for bit in bits))
    signed = [value - (value >> 63 << 64) for value in values]
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    edges = find_hamming_edges(df, radius, waves=2).collect()
    expected = find_pairs_within_radius({value: value for value in signed}, radius)
    assert set(map(tuple, edges)) <= set(expected)
    assert compute_expected_components(signed, edges) == compute_expected_components(
        signed, expected
    )


def make_edge_case_rows():
    long_text = generate_text(70_000, 1)
    return [
        *(
            (1, None),
            (2, ""),
            (3, " \t\n"),
            (4, "Two Words"),
            (5, "two\x0bwords"),
            (6, "Ünï"),
        ),
        *(
            (7, "ünï"),
            (8, long_text),
            (9, long_text + " more"),
            (None, "two words"),
            (None, "all alone"),
        ),
        *[(10, "the same row")] * 3,
        (10, "the same id with another text"),
    ]


def test_grouping_handles_edge_case_rows(documents):
    rows = make_edge_case_rows()
    components = [1, 1, 1, 4, 4, 6, 7, 8, 8, 4, None, 10, 10, 10, 10]
    expected = [
        (i, reference_simhash(text), component)
        for (i, text), component in zip(rows, components)
    ]
    actual = find_near_duplicate_groups(
        documents(rows).withColumn("fingerprint", lit("x"))
    ).collect()
    unsigned = [
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ]
    assert sorted(unsigned, key=repr) == sorted(expected, key=repr)


def test_deduplication_keeps_one_row_per_group(documents):
    docs_df = documents(make_edge_case_rows()).withColumns(
        {name: lit(0) for name in ("identity", "place")}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        4,
        6,
        7,
        8,
        10,
        10,
    ]


def test_empty_input(documents):
    assert find_near_duplicate_groups(documents([])).collect() == []
    assert drop_near_duplicates(documents([])).collect() == []
