import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from wagewheel.llm import queries
from wagewheel.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    write_shards,
)


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference(spark):
    keys = [0, -1, 2**63 - 1, -(2**63)]
    keys += [random.Random(seed).getrandbits(64) - 2**63 for seed in range(500)]
    shard_counts = (1, 2, 40, 1000, 2**31 - 1)
    df = spark.createDataFrame([(key,) for key in keys], "key long")
    actual = df.select(
        *(jump_hash(col("key"), count) for count in shard_counts)
    ).collect()
    assert list(map(list, actual)) == [
        [reference_jump_hash(key, count) for count in shard_counts] for key in keys
    ]


def test_shard_layout_on_sample_data(spark, sample, sample_rows):
    rows = queries.shard_layout(spark, sample).collect()
    texts = {row["doc_id"]: row["text"].encode() for row in sample_rows("documents")}
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {row.shard for row in rows} == set(range(40))
    assert all(row.grown_shard in (row.shard, 40) for row in rows)
    assert_contiguous_slots(rows)


def test_adding_shards_moves_proportional_fraction_of_rows(spark):
    moved = find_rows_to_move(spark.range(20_000), 8, 10, key="id").collect()
    assert {row.new_shard for row in moved} == {8, 9}
    assert len(moved) == pytest.approx(4000, rel=0.05)


def test_handles_skewed_null_and_duplicate_keys_with_column_name_collisions(spark):
    rows = [
        (key, None, "old", "mine", 1)
        for key in [7] * 300 + [None] * 50 + list(range(100))
    ]
    schema = "doc_id long, text string, slot string, row string, `a.b` int"
    sharded = assign_shards(spark.createDataFrame(rows, schema), 5)
    assert sharded.columns == ["doc_id", "text", "row", "a.b", "shard", "slot"]
    sharded = sharded.collect()
    assert Counter(row.doc_id for row in sharded) == Counter(row[0] for row in rows)
    assert len({(row.doc_id, row.shard) for row in sharded}) == 101
    assert_contiguous_slots(sharded)


def test_accepts_empty_input_and_rejects_zero_shards(documents):
    assert assign_shards(documents([]), 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(documents([]), 0)


def test_write_shards_round_trip(spark, documents, tmp_path):
    docs_df = documents(
        [(0, None), (1, ""), (2, "long " * 200_000), (3, "x"), (3, "x")]
    )
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    actual = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(actual) == Counter(assign_shards(docs_df, 3).drop("slot").collect())
