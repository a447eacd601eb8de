"""Tests for models against exact solutions and holdout data, including data leakage checks."""

import math
from datetime import datetime, timedelta
from decimal import Decimal
from statistics import mean, median

import numpy as np
import pytest

from tests.by_hand import get_latest_deliveries, group_by
from tests.support import (
    NOON,
    assert_same_rows,
    make_delivery,
    read_rows,
    collect_dicts,
    collect_sorted_tuples,
)
from wagewheel.models.anomalies import payout_anomaly_scores
from wagewheel.models.delivery_time import delivery_time_model
from wagewheel.models.forecast import courier_reward_forecast
from wagewheel.models.ratings import courier_rating_adjusted, missing_rating_model
from wagewheel.models.segments import courier_segments
from wagewheel.sources.warehouse import open_tables

JUNE = datetime(2023, 6, 1)
STARS = range(1, 6)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def large(request, data_dir):
    return str(data_dir / request.param)


def minutes(row):
    return (row["delivery_ts"] - row["order_ts"]) / timedelta(minutes=1)


def test_adjusted_ratings_match_closed_form_solution(spark, source):
    rows = [
        r
        for r in get_latest_deliveries(read_rows(source, "stg_deliveries"))
        if r["rate"] in STARS
    ]
    levels = {(name, row[name]) for row in rows for name in ("courier_id", "address")}
    index = {level: i for i, level in enumerate(levels)}
    global_mean = mean(row["rate"] for row in rows) if rows else 0
    normal_matrix = 5 * np.eye(len(index))
    rhs = np.zeros(len(index))
    for row in rows:
        level_indices = [
            index["courier_id", row["courier_id"]],
            index["address", row["address"]],
        ]
        normal_matrix[np.ix_(level_indices, level_indices)] += 1
        rhs[level_indices] += row["rate"] - global_mean
    effects = np.linalg.solve(normal_matrix, rhs)
    rows_by_courier = group_by(rows, lambda row: row["courier_id"])

    results = courier_rating_adjusted(spark, source).collect()
    assert sorted(row.courier_id for row in results) == sorted(rows_by_courier)
    for courier, count, raw_rating, adjusted_rating in results:
        assert count == len(rows_by_courier[courier])
        assert raw_rating == pytest.approx(
            mean(row["rate"] for row in rows_by_courier[courier])
        )
        assert adjusted_rating == pytest.approx(
            global_mean + effects[index["courier_id", courier]], abs=1e-6
        )


def test_rating_model_beats_training_mean_baseline(spark, large, root):
    rows = get_latest_deliveries(read_rows(large, "stg_deliveries"))
    train_labels = [
        row["rate"]
        for row in rows
        if row["delivery_ts"] < JUNE and row["rate"] in STARS
    ]
    results = missing_rating_model(spark, large, root).collect()
    actual, predicted = np.array(
        [row[1:] for row in results if row.actual_rate in STARS]
    ).T
    rmse, baseline_rmse = (
        np.sqrt(np.mean((actual - x) ** 2)) for x in (predicted, mean(train_labels))
    )

    assert len(results) == len(rows) - len(train_labels)
    assert rmse < 0.8 * baseline_rmse
    reported = open_tables(spark, root).state.reports["rating_rmse"]
    assert reported == pytest.approx({"error": rmse, "baseline_error": baseline_rmse})


def test_delivery_time_model_beats_training_median_baseline(spark, large, root):
    rows = get_latest_deliveries(read_rows(large, "stg_deliveries"))
    train_labels = [
        minutes(row)
        for row in rows
        if row["order_ts"] < JUNE and 0 < minutes(row) <= 240
    ]
    results = delivery_time_model(spark, large, root).collect()
    actual, predicted = np.array(
        [row[1:] for row in results if 0 < row.actual_minutes <= 240]
    ).T
    mae, baseline_mae = (
        np.mean(np.abs(actual - x)) for x in (predicted, median(train_labels))
    )

    assert len(results) == sum(row["order_ts"] >= JUNE for row in rows)
    assert mae < 0.8 * baseline_mae
    reported = open_tables(spark, root).state.reports["delivery_minutes_mae"]
    assert reported == pytest.approx(
        {"error": mae, "baseline_error": baseline_mae}, rel=1e-3
    )


def test_forecast_beats_median_reward_baseline(spark, data_dir):
    results = courier_reward_forecast(spark, str(data_dir / "sf0.1")).collect()
    previous, actual, forecast = np.array([row[1:] for row in results], dtype=float).T
    assert np.mean(np.abs(actual - forecast)) < 0.8 * np.mean(
        np.abs(actual - np.median(previous))
    )


def test_segments_are_non_empty_with_low_within_cluster_variance(spark, large):
    results = np.array([row[1:] for row in courier_segments(spark, large).collect()])
    features = np.column_stack([np.log(results[:, 0]), results[:, 1:4]])
    segment = results[:, 4]
    z_scores = (features - features.mean(axis=0)) / features.std(axis=0)
    inertia = sum(
        z_scores[segment == n].var(axis=0).sum() * (segment == n).sum()
        for n in range(5)
    )
    assert set(segment) == set(range(5))
    assert inertia < 0.55 * z_scores.size


def test_holdout_ratings_do_not_leak_into_predictions(spark, odd, tables):
    rows = get_latest_deliveries(read_rows(odd, "stg_deliveries"))
    perturbed_rows = [
        row | {"rate": 1} if row["delivery_ts"] >= JUNE else row for row in rows
    ]
    original_predictions, perturbed_predictions = (
        collect_dicts(
            missing_rating_model(spark, tables(stg_deliveries=staged)).drop(
                "actual_rate"
            )
        )
        for staged in (rows, perturbed_rows)
    )
    assert_same_rows(original_predictions, perturbed_predictions)
    assert all(1 <= row["predicted_rate"] <= 5 for row in original_predictions)


def test_post_order_fields_do_not_leak_into_predicted_time(spark, odd, tables):
    rows = get_latest_deliveries(read_rows(odd, "stg_deliveries"))
    outcome = {"delivery_ts": NOON, "rate": 1, "tip_sum": Decimal(7)}
    perturbed_rows = [row | outcome if row["order_ts"] >= JUNE else row for row in rows]
    original_predictions, perturbed_predictions = (
        collect_dicts(
            delivery_time_model(spark, tables(stg_deliveries=staged)).drop(
                "actual_minutes"
            )
        )
        for staged in (rows, perturbed_rows)
    )
    assert_same_rows(original_predictions, perturbed_predictions)
    assert all(0 < row["predicted_minutes"] <= 240 for row in original_predictions)


def test_target_month_does_not_leak_into_forecast(spark, odd, tables):
    ledger = read_rows(odd, "dm_courier_ledger")
    rows_by_month = group_by(
        ledger, lambda row: (row["settlement_year"], row["settlement_month"])
    )
    history_rows = [
        row
        for month, rows in rows_by_month.items()
        if month < (2022, 12)
        for row in rows
    ]
    previous_rewards = {
        row["courier_id"]: row["courier_reward_sum"] for row in rows_by_month[2022, 11]
    }
    actual_rewards = {
        row["courier_id"]: row["courier_reward_sum"] for row in rows_by_month[2022, 12]
    }
    expected = {
        (courier, reward, actual_rewards.get(courier, 0))
        for courier, reward in previous_rewards.items()
    }
    forecast_df = courier_reward_forecast(spark, odd)
    history_only_df = courier_reward_forecast(
        spark, tables(dm_courier_ledger=history_rows)
    )

    assert collect_sorted_tuples(
        forecast_df.drop("actual_reward")
    ) == collect_sorted_tuples(history_only_df.drop("actual_reward"))
    assert {row[:3] for row in forecast_df.collect()} == expected
    assert all(0 <= row.forecast_reward < math.inf for row in forecast_df.collect())


def test_segment_features_match_reference_implementation(spark, odd):
    expected = []
    latest_deliveries = get_latest_deliveries(read_rows(odd, "stg_deliveries"))
    for courier, rows in group_by(
        latest_deliveries, lambda row: row["courier_id"]
    ).items():
        ratings = [float(row["rate"]) for row in rows if row["rate"] in STARS]
        durations = [minutes(row) for row in rows if 0 < minutes(row) <= 240]
        tipped_share = mean(float(row["tip_sum"] > 0) for row in rows)
        if ratings and durations:
            expected.append(
                (courier, len(rows), mean(ratings), tipped_share, mean(durations))
            )
    features_df = courier_segments(spark, odd).drop("segment")
    assert_same_rows(
        collect_dicts(features_df),
        [dict(zip(features_df.columns, row)) for row in expected],
    )


@pytest.mark.parametrize("history", [0, 1, 2])
@pytest.mark.parametrize(
    "job",
    [
        missing_rating_model,
        delivery_time_model,
        courier_segments,
        payout_anomaly_scores,
    ],
)
def test_minimal_history_returns_rows_without_nulls_or_nans(
    spark, tables, job, history
):
    staged = [
        make_delivery(
            n,
            courier_id=str(n),
            rate=n + 1,
            delivery_ts=NOON + timedelta(minutes=n + 1),
        )
        for n in range(history)
    ]
    result_df = job(
        spark, tables(stg_deliveries=[*staged, make_delivery("new", order_ts=JUNE)])
    )
    rows = collect_sorted_tuples(result_df.drop("courier_name", "main_sign"))
    assert rows and all(
        value is not None and value == value for row in rows for value in row
    )


@pytest.mark.parametrize(
    "job",
    [
        missing_rating_model,
        delivery_time_model,
        courier_reward_forecast,
        courier_segments,
        payout_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()


def test_injected_fraud_patterns_rank_highest(spark, sample, tables):
    # Synthetic data: one courier for each of four ways to game the payout rules.
    fraud_patterns = {
        "cheap_five_stars": {"sum": 20},
        "instant_five_stars": {"delivery_ts": NOON + timedelta(minutes=1)},
        "inflated_tips": {"tip_sum": 5_000},
        "same_address_five_stars": {"address": "own flat"},
    }
    injected_rows = [
        make_delivery(
            f"{signal}-{n}",
            **{"courier_id": signal, "address": f"flat {n}"} | overrides,
        )
        for signal, overrides in fraud_patterns.items()
        for n in range(15)
    ]
    source = tables(stg_deliveries=read_rows(sample, "stg_deliveries") + injected_rows)
    ranked = payout_anomaly_scores(spark, source).orderBy("place").collect()

    assert {(row.courier_id, row.main_sign) for row in ranked[:4]} == {
        (s, s) for s in fraud_patterns
    }
    assert ranked[3].anomaly_score > 2 * ranked[4].anomaly_score
    assert [row.place for row in ranked] == [*range(1, len(ranked) + 1)]
