import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.prose import generate_text
from wagewheel.llm import bin_completion, queries, tokenizing
from wagewheel.llm.packing import assemble_sequences, pack_pieces
from wagewheel.llm.tokenizing import tokenize_and_split


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_pieces(rows, path, max_length):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            piece_tokens = ids[start : start + max_length]
            yield doc_id, piece_index, start, len(piece_tokens), struct.pack(
                f"<{len(piece_tokens)}I", *piece_tokens
            )


def get_validated_sequence_sizes(rows):
    """Return the size of each sequence, asserting that its pieces are contiguous from offset 0."""
    sizes = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sizes[row.sequence_id]
        sizes[row.sequence_id] += row.length
    return list(sizes.values())


def compute_optimal_bin_count(lengths, capacity):
    @cache
    def solve(remaining):
        if not remaining:
            return 0, capacity
        subproblems = (
            (solve(remaining[:i] + remaining[i + 1 :]), size)
            for i, size in enumerate(remaining)
        )
        return min(
            (bins, used + size) if used + size <= capacity else (bins + 1, size)
            for (bins, used), size in subproblems
        )

    return solve(tuple(sorted(lengths)))[0]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=11))
def test_bin_completion_is_optimal(lengths):
    bins = bin_completion.pack(lengths, 30, effort=10**7)
    assert sorted(length for bin_items in bins for length in bin_items) == sorted(
        lengths
    )
    assert all(sum(bin_items) <= 30 for bin_items in bins)
    assert len(bins) == compute_optimal_bin_count(lengths, 30)
    assert (
        bin_completion.BinCompletionSearch(lengths, 30, 10**7).into(len(bins))
        is not None
    )


def test_search_beats_best_fit_and_falls_back_with_zero_budget():
    lengths = [5, 4, 3, 3, 3, 2]
    assert len(bin_completion.pack(lengths, 10, effort=1000)) == 2
    assert bin_completion.pack(lengths, 10, effort=0) == [(5, 4), (3, 3, 3), (2,)]


def test_search_keeps_improvements_when_budget_is_exhausted():
    lengths = random.Random(0).choices(range(150, 380), k=3000)
    bins = bin_completion.pack(lengths, 1024, effort=60_000)
    assert sorted(sum(bins, ())) == sorted(lengths) and max(map(sum, bins)) <= 1024
    assert len(bins) < len(bin_completion.best_fit_decreasing(lengths, 1024))


def test_sample_packs_into_minimum_number_of_sequences(spark, sample, sample_rows):
    docs = [(row["doc_id"], row["text"]) for row in sample_rows("documents")]
    expected = [
        (*p[:4], zlib.crc32(p[4]))
        for p in compute_expected_pieces(docs, get_tokenizer_path(), 4096)
    ]
    rows = queries.packed_pieces(spark, sample).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sizes = get_validated_sequence_sizes(rows)
    assert max(sizes) <= 4096 and len(sizes) == math.ceil(sum(sizes) / 4096)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_texts_round_trip_through_packing(documents, name):
    texts = [
        None,
        "",
        " \n",
        "J̌ ́a ΟΔΟΣ it 's\xa0so\x1cx",
        "a<|endoftext|>b 😀",
        "a " * 63,
    ]
    rows = [
        *enumerate([*texts, "a " * 64, generate_text(9000, 1)]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = documents(rows).withColumn("length", lit("mine"))
    pieces_df = tokenize_and_split(docs, get_tokenizer_path(name), 1, 64)
    expected = list(compute_expected_pieces(rows, get_tokenizer_path(name), 64))
    assert Counter(map(tuple, pieces_df.collect())) == Counter(expected)
    unpacked = Counter()
    for row in assemble_sequences(pack_pieces(pieces_df, 64)).collect():
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64]):
            unpacked[doc_id, bytes(row.ids[4 * start : 4 * end])] += 1
    assert unpacked == Counter((piece[0], piece[4]) for piece in expected)


@pytest.mark.parametrize("room", [0, 10_000, 1 << 20])
def test_word_cache_does_not_change_token_ids(monkeypatch, room):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", room)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoder = tokenizing.Encoder(tokenizer.to_str())
    for text in (
        generate_text(300, 1),
        generate_text(300, 1),
        f"x^2 ^ {generate_text(9000, 2)}",
        generate_text(300, 3),
    ):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_sharding_adds_at_most_one_sequence_per_shard(spark):
    lengths = random.Random(0).choices(range(1, 200), k=4000) + [77] * 2000
    df = spark.createDataFrame(
        [(n, "x", "x") for n in lengths], ["length", "lot", "offset"]
    )
    packed_df = pack_pieces(df, 512, lot_size=1000)
    assert packed_df.columns == ["length", "lot", "sequence_id", "offset"]
    sizes = get_validated_sequence_sizes(packed_df.collect())
    assert sum(sizes) == sum(lengths) and max(sizes) <= 512
    assert len(sizes) <= sum(lengths) / 512 + 6


def test_empty_input_and_invalid_piece_lengths(spark, documents):
    assert (
        pack_pieces(
            tokenize_and_split(documents([]), get_tokenizer_path(), 1, 8), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(spark.createDataFrame([(9,), (0,), (None,), (8,)], "length int"), 8)
