"""Compare approximate aggregates with exact results and check the audit sample for bias."""

import math
from statistics import mean

import pytest

from tests.by_hand import get_latest_deliveries, group_by
from tests.support import (
    NOON,
    make_delivery,
    read_rows,
    collect_dicts,
    run_sql,
    make_timestamp_row,
    collect_sorted_tuples,
)
from wagewheel.marts import estimates
from wagewheel.marts.sales import payout_audit_sample
from wagewheel.plans.sql import linked
from wagewheel.sources.warehouse import open_tables


def test_distinct_estimates_are_within_five_percent(spark, source):
    staged = read_rows(source, "stg_deliveries")
    periods = group_by(staged, lambda row: f"{row['order_ts']:%Y-%m}")
    periods |= group_by(staged, lambda row: "all")
    actual = collect_dicts(estimates.approx_monthly_distincts(spark, source))

    assert sorted(row["period"] for row in actual) == sorted(periods)
    for row in actual:
        rows = periods[row["period"]]
        assert row["row_count"] == len(rows)
        for name, column in estimates.DISTINCT_COUNT_COLUMNS.items():
            exact = len({delivery[column] for delivery in rows})
            assert row[f"{name}_estimate"] == pytest.approx(exact, rel=0.05, abs=2)


def test_stored_sketches_roll_up_by_year_and_count_empty_address(spark, tables, root):
    staged = [
        make_delivery(month, order_ts=NOON.replace(month=month), address="")
        for month in (1, 2)
    ]
    estimates.approx_monthly_distincts(spark, tables(stg_deliveries=staged), root)
    sketches_df = open_tables(spark, root).read(estimates.MONTHLY_SKETCHES)
    yearly_df = estimates.estimate_distincts(sketches_df, "left(period, 4)")
    assert collect_sorted_tuples(yearly_df) == [("2023", 2, 2, 1, 1)]


def test_quantile_rank_error_is_within_half_a_percent(spark, source):
    rows = get_latest_deliveries(read_rows(source, "stg_deliveries"))
    intervals = [
        (r["order_ts"], r["delivery_ts"])
        for r in rows
        if r["delivery_ts"] >= r["order_ts"]
    ]
    groups = group_by(
        intervals,
        lambda interval: (interval[0].date().replace(day=1), interval[0].hour),
    )
    actual = estimates.approx_delivery_quantiles(spark, source).collect()

    assert len(actual) == len(groups)
    for month, hour, count, *quantiles in actual:
        seconds = sorted(
            (end - start).total_seconds() for start, end in groups[month, hour]
        )
        assert count == len(seconds)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * count), 1)
            max_rank = min(math.ceil((probability + 0.005) * count + 1), count)
            assert seconds[min_rank - 1] <= estimate <= seconds[max_rank - 1]


def test_frequent_address_threshold_is_inclusive(spark, tables):
    addresses = ["", "", "", "twice", "twice", *map(str, range(295))]
    source = tables(
        dm_delivery=[(n, 1, "d", address) for n, address in enumerate(addresses)]
    )
    assert collect_sorted_tuples(
        estimates.approx_frequent_addresses(spark, source, 0.01)
    ) == [("", 3, 300)]


def test_sample_contains_distinct_source_facts_from_every_stratum(spark, source):
    def stratum_key(row):
        return row["settlement_year"], row["settlement_month"], row["rate"]

    def get_fact_values(row):
        return row["fact_id"], row["courier_id"], row["total_sum"], row["tip_sum"]

    strata = group_by(run_sql(source, f"WITH {linked()} FROM dated"), stratum_key)
    sampled = group_by(collect_dicts(payout_audit_sample(spark, source)), stratum_key)

    assert sampled.keys() == strata.keys()
    for key, rows in sampled.items():
        size = len(strata[key])
        assert sorted(row["draw_no"] for row in rows) == [*range(1, min(size, 20) + 1)]
        assert {row["stratum_size"] for row in rows} == {size}
        assert len(
            set(map(get_fact_values, rows)) & set(map(get_fact_values, strata[key]))
        ) == len(rows)


def test_sample_is_deterministic_per_seed_and_unbiased_by_id(spark, tables):
    facts = [(n, 1, 1, 1, n, 5, 0) for n in range(4_000)]
    dimensions = {
        "dm_orders": [(1, 1, 1, "o")],
        "dm_timestamps": [make_timestamp_row(1, NOON)],
    }

    def draw_sample(rows, seed):
        sample_df = payout_audit_sample(
            spark, tables(fct_sales=rows, **dimensions), 400, seed
        )
        return collect_sorted_tuples(sample_df, "draw_no", "fact_id")

    baseline = draw_sample(facts, 1)
    assert baseline == draw_sample(facts[::-1], 1) != draw_sample(facts, 2)
    assert mean(fact_id for _, fact_id in baseline) == pytest.approx(2_000, abs=200)
