"""Tests for operators against plain Python reference results and under data skew."""

import random
from datetime import datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest

from tests.by_hand import group_by, round_half_up
from tests.support import collect_sorted_tuples
from wagewheel.functions import numbers, times
from wagewheel.operators.components import connected_components
from wagewheel.operators.deliveries import get_current_deliveries
from wagewheel.operators.grouping import summarize, top_per_group
from wagewheel.operators.joins import KeySet, lookup_join, split_possible_duplicates
from wagewheel.operators.ordering import exact_quantiles, number_rows
from wagewheel.schema import STG_DELIVERIES
from wagewheel.sources.warehouse import open_tables

# Lower the thresholds so that Spark plans small test tables as it would large ones.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


@pytest.fixture
def plan_of(capsys):
    def get_executed_plan(df):
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_executed_plan


@pytest.fixture
def hot_rows(spark, configure):
    configure(LARGE_SCALE_CONF)
    return spark.range(60_000, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def test_lookup_join_uses_skew_join_between_aggregations_on_join_key(hot_rows, plan_of):
    min_ids_df = summarize(hot_rows, ["key"], "min(id) AS first")
    spans_df = summarize(
        lookup_join(hot_rows, min_ids_df, "key"), ["key"], "max(id - first) AS span"
    )
    assert "skew=true" in plan_of(spans_df)
    assert collect_sorted_tuples(spans_df.filter("span > 0")) == [(0, 59_997)]


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(spark.range(1), spark.sql("SELECT 0 AS id"), "id")


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_key_set_is_broadcast_only_below_size_threshold(hot_rows, plan_of, limit, join):
    df = hot_rows.selectExpr("CAST(key AS string)")
    matched_df = KeySet(
        df.filter("key IN ('0', '7')"), "key", broadcast_bytes=limit
    ).pick(df)
    assert join in plan_of(matched_df)
    assert matched_df.count() == 20_001


@pytest.mark.parametrize(("limit", "most_others"), [(1 << 26, 22_000), (48, 61_000)])
def test_all_duplicate_keys_are_detected_even_when_filter_is_saturated(
    hot_rows, monkeypatch, limit, most_others
):
    monkeypatch.setattr("wagewheel.operators.joins.BROADCAST_BYTES", limit)
    df = hot_rows.union(hot_rows.filter("key BETWEEN 1 AND 1500"))
    unique_df, candidates_df = split_possible_duplicates(
        df.selectExpr("nullif(key, 0) AS key"), "key"
    )
    assert unique_df.filter("key IS NULL OR key <= 1500").isEmpty()
    assert 61_000 - unique_df.count() == candidates_df.count() <= most_others


def test_row_numbering_is_globally_ordered_and_distributed(hot_rows):
    numbered_df = number_rows(hot_rows, ["key", "id"], "n")
    sorted_rows = sorted(numbered_df.select("key", "id", "n").collect())
    assert [row.n for row in sorted_rows] == [*range(1, 60_001)]
    partition_sizes_df = summarize(
        numbered_df.selectExpr("spark_partition_id() AS task"), ["task"], "count(*)"
    )
    assert max(size for _, size in partition_sizes_df.collect()) < 6_000


@pytest.mark.parametrize("limit", [3, 1_500])
def test_top_per_group_handles_skewed_group(hot_rows, plan_of, limit):
    top_df = top_per_group(hot_rows, ["key"], "id DESC", limit, "place")
    assert ("Partial" if limit == 3 else "_salt") in plan_of(top_df)
    actual = sorted(top_df.filter("key = 0").select("place", "id").collect())
    assert actual == [(rank, 60_000 - 3 * rank) for rank in range(1, limit + 1)]


@pytest.mark.parametrize("bucket_bits", [0, 3, 20])
def test_quantiles_match_numpy(spark, bucket_bits):
    rng = random.Random(bucket_bits)
    rows = [
        (size, rng.randint(-40, 40))
        for size in (1, 2, 3, 10, 11, 500)
        for _ in range(size)
    ]
    df = spark.createDataFrame([*rows, (1, None), (0, None)], "size int, value bigint")
    probabilities = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    actual = exact_quantiles(
        df, ["size"], "value", probabilities, bucket_bits
    ).collect()

    assert len(actual) == 6
    for size, *quantiles in actual:
        values = [value for group, value in rows if group == size]
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


def test_connected_components_handles_long_chain_star_and_small_groups(spark):
    chain = [(n, n + 1) for n in range(2_999)]
    star = [(5_000, n) for n in range(5_001, 6_000)]
    triples = [(n, n + step) for n in range(9_000, 9_300, 3) for step in (0, 1, 2)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *triples, (7, 8), (-1, -1)], "node int, other int"
    )
    components = group_by(
        connected_components(edges_df).collect(), lambda row: row.component
    )

    expected = [[*range(3_000)], [*range(5_000, 6_000)]]
    expected += [[n, n + 1, n + 2] for n in range(9_000, 9_300, 3)]
    assert (
        sorted(sorted(row.node for row in rows) for rows in components.values())
        == expected
    )


def test_current_deliveries_use_partial_aggregation_and_column_pruning(
    spark, odd, plan_of
):
    plan = plan_of(
        get_current_deliveries(
            open_tables(spark, odd).read(STG_DELIVERIES), "courier_id"
        )
    )
    assert "partial_max" in plan
    assert "address" not in plan


def test_means_are_exact_and_round_half_away_from_zero(spark):
    pairs_df = spark.range(-2_000, 2_001).selectExpr(
        "id", "explode(array(0L, 2, 3, 8, 400)) AS n"
    )
    mean_exprs = numbers.mean_to_integer("id", "n"), numbers.mean_to_two_decimals(
        "id", "n"
    )
    for total, count, *actual in pairs_df.selectExpr("*", *mean_exprs).collect():
        assert actual == [
            round_half_up(Fraction(total, count), p) if count else None for p in (0, 2)
        ]


def test_timestamp_in_session_timezone_dst_gap_is_not_shifted(spark):
    dst_gap_time = datetime(2023, 3, 12, 2, 30, 7, 120000)
    ts = times.time_literal(dst_gap_time)
    result_df = spark.range(1).selectExpr(
        times.time_of_day(ts),
        times.hour_start(ts),
        times.truncate_to_seconds(ts),
        times.micros_between(times.time_literal(dst_gap_time - timedelta(hours=1)), ts),
    )
    assert collect_sorted_tuples(result_df) == [
        (
            "02:30:07.120000",
            datetime(2023, 3, 12, 2),
            dst_gap_time.replace(microsecond=0),
            3_600_000_000,
        )
    ]
