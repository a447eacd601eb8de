"""Tests for reports and streams on small synthetic inputs with hand-calculated results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    NOON,
    as_record,
    make_delivery,
    responses,
    make_timestamp_row,
    collect_sorted_tuples,
)
from wagewheel.audits import constraints, feeds, history, reconciliation
from wagewheel.marts import couriers, finance, payouts, sales
from wagewheel.plans import keys, settlement, staging
from wagewheel.streaming import activity, ingest

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
DECEMBER = datetime(2022, 12, 31, 23, 59)
JANUARY = datetime(2023, 1, 1)


def make_sales_tables(*facts):
    """Build detail-layer tables with one order per (courier, timestamp, total, rating, tip)."""
    indexed_facts = list(enumerate(facts, 1))
    return {
        "dm_timestamps": [make_timestamp_row(n, fact[1]) for n, fact in indexed_facts],
        "dm_orders": [(n, fact[0], n, f"o{n}") for n, fact in indexed_facts],
        "fct_sales": [
            (n, n, -1, 1, Decimal(f[2]), f[3], Decimal(f[4])) for n, f in indexed_facts
        ],
    }


def published(row_id, *amounts, courier=None, year=2023, month=5, name="Name"):
    """Build a single-order ledger row from its order total, rating, fee, pay, tips and reward."""
    return (row_id, courier or row_id, name, year, month, 1, *map(Decimal, amounts))


def band(tier_id, tariff, *values):
    return (tier_id, tariff, *(value and Decimal(value) for value in values))


def collect_formatted_rows(df, *columns):
    """Collect sorted rows with decimals as strings, so expected values can be plain literals."""
    rows = collect_sorted_tuples(df, *columns)
    return [tuple(str(x) if isinstance(x, Decimal) else x for x in row) for row in rows]


def test_tier_and_minimum_pay_use_unrounded_rating_and_share(spark, tables):
    borderline_facts = [(1, NOON, 100, rating, 0) for rating in [4] * 13 + [5] * 112]
    source = tables(**make_sales_tables(*borderline_facts, (2, NOON, "1999.99", 3, 0)))
    columns = (
        "courier_id",
        "rate_avg",
        "tier",
        "share_pay",
        "minimum_applied",
        "top_up",
    )
    assert collect_formatted_rows(
        payouts.courier_month_tiers(spark, source), *columns
    ) == [
        (1, "4.90", 3, "1000.00", False, "0.00"),
        (2, "3.00", 1, "100.00", True, "0.00"),
    ]
    assert [
        row[4:]
        for row in collect_formatted_rows(payouts.courier_tier_headroom(spark, source))
    ] == [
        (3, 1, 49, "1000.00", "1250.00", "875.00"),
        (1, 1, None, "100.00", "150.00", None),
    ]


def test_overlapping_bands_resolve_to_lowest_id_and_gaps_to_null(spark, tables):
    tiers = [
        band(2, "overlap", None, None, "0.5", "1"),
        band(1, "overlap", "4.5", "4.51", "0.1", "30"),
        band(3, "gap", None, "4.5", "0.1", "1"),
        band(4, "unpriced", None, None, None, "1"),
    ]
    source = tables(
        **make_sales_tables((1, NOON, 100, 4, 0), (1, NOON, "1000.05", 5, 0)),
        payout_tiers=tiers,
    )
    assert collect_formatted_rows(payouts.payout_by_tariff(spark, source)) == [
        ("gap", 1, 2023, 5, None, None, None),
        ("overlap", 1, 2023, 5, 1, "110.01", "130.01"),
    ]


def test_marts_include_unrated_months_from_daily_run(spark, tables, root):
    source = tables(
        stg_couriers=[("ann", "Ann")],
        stg_deliveries=[
            make_delivery(1, order_ts=NOON - 30 * DAY),
            make_delivery(2, rate=None),
        ],
        payout_tiers=[band(1, "flat", None, None, "0.1", "1")],
    )
    settlement.settlement_daily_run(spark, source, root)
    payouts_df = payouts.payout_by_tariff(spark, root, tiers_in=source)
    assert collect_formatted_rows(
        payouts_df, "settlement_month", "monthly_minimum_pay"
    ) == [(4, "100.00"), (5, None)]
    adjustments_df = reconciliation.ledger_adjustments(spark, root)
    assert collect_formatted_rows(
        adjustments_df, "settlement_month", "status", "adjustment"
    ) == [(5, "unrated", None)]
    transitions_df = payouts.courier_tier_transitions(spark, root)
    assert collect_formatted_rows(transitions_df) == [
        (2023, 4, 0, 4, 1),
        (2023, 5, 4, None, 1),
    ]


def test_tier_transitions_cross_year_boundary(spark, tables):
    facts = (1, DECEMBER, 1, 3, 0), (1, JANUARY, 1, 5, 0)
    facts += (2, DECEMBER, 1, 3, 0), (3, NOON, 1, 4, 0)
    assert collect_formatted_rows(
        payouts.courier_tier_transitions(spark, tables(**make_sales_tables(*facts)))
    ) == [
        (2022, 12, 0, 1, 2),
        (2023, 1, 1, 0, 1),
        (2023, 1, 1, 4, 1),
        (2023, 5, 0, 2, 1),
    ]


def test_accrual_is_negative_after_tier_drop_and_resets_monthly(spark, tables):
    facts = (
        (1, DECEMBER - DAY, 10000, 5, 0),
        (1, DECEMBER, 100, 1, 10),
        (1, JANUARY, 10, 4, 0),
    )
    assert collect_formatted_rows(
        payouts.payout_accrual_by_day(spark, tables(**make_sales_tables(*facts)))
    ) == [
        (1, date(2022, 12, 30), "10000.00", 4, "1000.00", "1000.00"),
        (1, date(2022, 12, 31), "10100.00", 1, "514.50", "-485.50"),
        (1, date(2023, 1, 1), "10.00", 2, "150.00", "150.00"),
    ]


def test_reward_is_audited_against_stored_pay(spark, tables):
    ledger = [
        published(1, 10000, "4.50", 2500, 700, 100, "795.01"),
        published(2, 10000, "4.51", 2500, 700, 100, 795),
        published(3, 10000, "4.51", 2500, 700, 100, 895),
        published(4, 10000, "4.51", "2500.01", 800, 100, "895.02", month=13),
    ]
    audit_df = constraints.ledger_amount_audit(spark, tables(dm_courier_ledger=ledger))
    assert collect_formatted_rows(audit_df, "id", "rule") == [
        *((2, "pay"), (3, "pay"), (3, "reward")),
        *((4, "fee"), (4, "period"), (4, "reward")),
    ]


def test_issues_allowed_by_table_constraints_are_warnings(spark, tables):
    source = tables(
        dm_courier=[(1, "a", "n" * 51), (2, "b", "n" * 50)],
        dm_timestamps=[
            (1,),
            make_timestamp_row(2, datetime(2021, 12, 31)),
            (3, *make_timestamp_row(3, NOON)[1:4], 9),
        ],
        fct_sales=[(1, 1, 1, 1, -1, None, 0)],
        dm_courier_ledger=[published(1, *[0] * 6, name="n" * 51)],
    )
    assert collect_formatted_rows(
        constraints.stored_constraint_check(spark, source)
    ) == [
        ("dm_courier", 1, "name_length", "warning"),
        ("dm_courier_ledger", 1, "name_length", "violation"),
        ("dm_timestamps", 1, "null_ts", "warning"),
        ("dm_timestamps", 2, "year_range", "violation"),
        ("dm_timestamps", 3, "parts_differ", "warning"),
        ("fct_sales", 1, "negative_total_sum", "violation"),
    ]


def test_layers_reconcile_by_month_and_orphan_facts_are_reported(spark, tables):
    detail_tables = make_sales_tables((1, DECEMBER, 2000, 5, 0))
    detail_tables["fct_sales"].append((9, 99, 1, 1, 7, 5, 0))
    source = tables(
        **detail_tables,
        dm_courier=[(1, "ann", "Ann")],
        stg_deliveries=[
            make_delivery(ts, order_id="o1", order_ts=ts) for ts in (DECEMBER, JANUARY)
        ]
        * 2,
        dm_courier_ledger=[published(1, 2000, *[0] * 5, year=2022, month=12)],
    )
    assert collect_formatted_rows(
        reconciliation.layer_reconciliation(spark, source)
    ) == [
        (0, 0, 0, "0.00", 1, "7.00", 0, "0.00", False),
        (2022, 12, 1, "2000.00", 1, "2000.00", 1, "2000.00", True),
    ]
    assert collect_formatted_rows(sales.order_facts_wide(spark, source)) == [
        (1, "o1", 1, "ann", "Ann", DECEMBER, 2022, 12, 31, 1, "2000.00", 5, "0.00"),
        (9, *[None] * 8, 1, "7.00", 5, "0.00"),
    ]


def test_totals_count_distinct_couriers_per_rollup_level(spark, tables):
    ledger = [
        published(
            n, 1000, 5, 250, 200, 100, 295, courier=courier, year=year, month=month
        )
        for n, (courier, year, month) in enumerate(
            [(1, 2022, 12), (1, 2023, 1), (2, 2023, 1)]
        )
    ]
    totals_df = finance.settlement_totals(spark, tables(dm_courier_ledger=ledger))
    assert [(*row[:5], row[-1]) for row in collect_formatted_rows(totals_df)] == [
        ("all", 0, 0, 2, 3, "15.00"),
        ("month", 2022, 12, 1, 1, "5.00"),
        ("month", 2023, 1, 2, 2, "10.00"),
        ("year", 2022, 0, 1, 1, "5.00"),
        ("year", 2023, 0, 2, 2, "10.00"),
    ]


def test_rolling_window_spans_seven_calendar_days(spark, tables):
    facts = (
        (1, NOON, "0.02", 4, 0),
        (2, NOON + 6 * DAY, 10, 4, 1),
        (2, NOON + 7 * DAY, 100, 5, 0),
    )
    assert collect_formatted_rows(
        sales.daily_sales_mart(spark, tables(**make_sales_tables(*facts)))
    ) == [
        (date(2023, 5, 10), 1, 1, "0.02", "0.01", "0.00", "4.00", "0.02", 1),
        (date(2023, 5, 16), 1, 1, "10.00", "2.50", "1.00", "4.00", "10.02", 2),
        (date(2023, 5, 17), 1, 1, "100.00", "25.00", "0.00", "5.00", "110.00", 1),
    ]


def test_drift_compares_min_staged_name_with_first_stored_name(spark, tables):
    source = tables(
        stg_couriers=[("same", "b"), ("same", "B"), ("case", "ann"), ("new", "")],
        dm_courier=[(2, "same", "A"), (1, "same", "B"), (3, "case", "Ann")],
        dm_restaurants=[(1, "same", "Closed")],
    )
    assert collect_formatted_rows(reconciliation.dimension_drift(spark, source)) == [
        ("courier", "case", "renamed", "ann", "Ann"),
        ("courier", "new", "new", "", None),
        ("restaurant", "same", "gone", None, "Closed"),
    ]


def test_unknown_couriers_count_current_rows_only(spark, tables):
    staged = [
        make_delivery(1, courier_id="replaced", delivery_ts=NOON),
        make_delivery(1),
        *[make_delivery(2, courier_id="Ann", order_id="o", sum=-5)] * 2,
        make_delivery(
            3, courier_id="Ann", order_id="o", delivery_ts=NOON + DAY, tip_sum=1
        ),
    ]
    source = tables(stg_deliveries=staged, dm_courier=[(1, "ann", "Ann")])
    assert collect_formatted_rows(
        reconciliation.unknown_courier_deliveries(spark, source)
    ) == [("Ann", 2, 1, "995.00", "1.00", NOON + 30 * MINUTE, NOON + DAY)]


def test_reports_records_missed_by_watermark(spark, tables):
    staged = [make_delivery(1, delivery_ts=NOON, rate=None), make_delivery(2)]
    api_deliveries = [
        *staged,
        make_delivery(1, delivery_ts=NOON),
        make_delivery(3, delivery_ts=NOON),
        make_delivery(4),
    ]
    pages = responses(
        *(
            ("deliveries", NOON + n * DAY, [*map(as_record, api_deliveries)])
            for n in (2, 1)
        )
    )
    source = tables(api_responses=pages, stg_deliveries=staged)
    missed_df = feeds.deliveries_missed_by_watermark(spark, source)
    assert collect_formatted_rows(missed_df, "delivery_id", "first_run_ts", "kind") == [
        ("1", NOON + DAY, "revision"),
        ("3", NOON + DAY, "new_delivery"),
    ]


def test_tracks_version_history_of_single_delivery(spark, tables):
    """A delivery is moved to April at midnight on June 1, resent, then given a stale revision."""
    june = datetime(2023, 6, 1)
    july = datetime(2023, 7, 5)
    revised_fields = {
        "order_ts": NOON - 30 * DAY,
        "delivery_ts": NOON + HOUR,
        "rate": None,
        "sum": 900,
    }
    source = tables(
        stg_deliveries=[
            make_delivery(1),
            make_delivery(1, **revised_fields, loaded_at=june),
            make_delivery(1, loaded_at=july),
            make_delivery(1, tip_sum=5, loaded_at=july),
        ]
    )
    current_df = staging.deliveries_current(spark, source)
    assert collect_formatted_rows(
        current_df, "rate", "sum", "loaded_at", "staged_rows"
    ) == [(None, "900.00", june, 4)]
    assert collect_formatted_rows(history.delivery_revisions(spark, source)) == [
        ("1", 2, june, "order_ts,delivery_ts,rate,sum", "-100.00", "0.00", 5, None),
        (
            "1",
            3,
            july,
            "order_ts,delivery_ts,rate,sum,tip_sum",
            "100.00",
            "5.00",
            None,
            5,
        ),
    ]
    assert collect_formatted_rows(history.source_totals_as_of(spark, source)) == [
        (date(2023, 6, 1), date(2023, 5, 1), 1, 1, "1000.00", "0.00"),
        (date(2023, 7, 1), date(2023, 4, 1), 1, 0, "900.00", "0.00"),
        (date(2023, 8, 1), date(2023, 4, 1), 1, 0, "900.00", "0.00"),
    ]
    deduplicated_df = ingest.stream_drop_resent(spark, source, batches=2)
    assert collect_formatted_rows(deduplicated_df, "rate", "tip_sum") == [
        (5, "0.00"),
        (5, "5.00"),
        (None, "0.00"),
    ]


@pytest.mark.parametrize(
    ("feed", "job"),
    [
        ("couriers", feeds.courier_name_history),
        ("restaurants", feeds.restaurant_name_history),
    ],
)
def test_name_validity_intervals_skip_failed_runs_and_close_on_absence(
    spark, tables, feed, job
):
    listings = [("a", "X"), None, ("a", "X"), ("a", "x"), ("b", "B"), ("a", "x")]
    bodies = (listing and [dict(zip(("_id", "name"), listing))] for listing in listings)
    pages = responses(*((feed, NOON + n * DAY, body) for n, body in enumerate(bodies)))
    assert collect_formatted_rows(job(spark, tables(api_responses=pages))) == [
        ("a", NOON, NOON + 3 * DAY, "X"),
        ("a", NOON + 3 * DAY, NOON + 4 * DAY, "x"),
        ("a", NOON + 5 * DAY, None, "x"),
        ("b", NOON + 4 * DAY, NOON + 5 * DAY, "B"),
    ]


def test_new_order_keys_follow_max_id_in_code_point_order(spark, tables):
    source = tables(
        stg_deliveries=[
            make_delivery(n, order_id=order) for n, order in enumerate("😀\uffeeaBak")
        ],
        dm_orders=[(7, 1, 1, "k"), (3, 1, 1, "k"), (9, 1, 1, "unstaged")],
    )
    actual_keys = {
        row.order_id: row[1:]
        for row in keys.order_surrogate_keys(spark, source).collect()
    }
    expected_new_keys = {order: (10 + n, True) for n, order in enumerate("Ba\uffee😀")}
    assert actual_keys == {"k": (3, False)} | expected_new_keys


def test_order_with_two_couriers(spark, tables):
    staged = [
        make_delivery("B", order_id="o", courier_id="bob", rate=4, tip_sum=10),
        make_delivery("a", order_id="o", tip_sum=30),
    ]
    source = tables(stg_deliveries=staged)
    assert collect_formatted_rows(couriers.shared_order_attribution(spark, source)) == [
        ("o", "ann", "bob", 1, "1000.00", "30.00", "-30.00"),
        ("o", "bob", "bob", 1, "1000.00", "10.00", "30.00"),
    ]
    rounding_df = couriers.rating_rounding_effect(spark, source)
    assert collect_formatted_rows(rounding_df) == [
        ("bob", 2023, 5, 1, 5.0, 4.5, 4, 3, True)
    ]


def test_quantiles_interpolate_between_plausible_durations(spark, tables):
    minutes = (-1, 0, 1, 2, 4, 240, 241)
    staged = [
        make_delivery(n, delivery_ts=NOON + n * MINUTE, rate=n % 2 or None)
        for n in minutes
    ]
    assert collect_formatted_rows(
        couriers.courier_delivery_times(spark, tables(stg_deliveries=staged))
    ) == [("ann", date(2023, 5, 1), 7, 1.0, 4, 3705.0, 180.0, pytest.approx(10152))]


def test_peak_load_spans_year_boundary_and_adjacent_intervals_do_not_overlap(
    spark, tables
):
    intervals = (-60, 10), (-30, 0), (0, 20), (5, 20), (10, 30), (0, 241)
    staged = [
        make_delivery(
            n, order_ts=JANUARY + start * MINUTE, delivery_ts=JANUARY + end * MINUTE
        )
        for n, (start, end) in enumerate(intervals)
    ]
    peaks_df = couriers.courier_peak_load(spark, tables(stg_deliveries=staged))
    assert collect_formatted_rows(peaks_df) == [("ann", 5, 3, JANUARY + 5 * MINUTE)]


def test_handover_groups_are_transitive_across_superseded_versions(spark, tables):
    assignments = (1, "c"), (1, "b"), (2, "b"), (2, "D"), (3, "D"), (4, "alone")
    source = tables(
        stg_deliveries=[
            make_delivery(n, courier_id=courier) for n, courier in assignments
        ]
    )
    assert collect_formatted_rows(couriers.courier_handover_groups(spark, source)) == [
        *(("D", "D", 3, 3), ("alone", "alone", 1, 1)),
        *(("b", "D", 3, 3), ("c", "D", 3, 3)),
    ]


def test_delivery_revised_into_next_hour_counts_in_both_windows(spark, tables):
    staged = [
        make_delivery(1, delivery_ts=NOON, loaded_at=NOON + 48 * HOUR),
        make_delivery(1, delivery_ts=NOON + HOUR),
        make_delivery(1, delivery_ts=NOON, loaded_at=NOON + 48 * HOUR + MINUTE),
        make_delivery(2, delivery_ts=NOON + 59 * MINUTE),
    ]
    hourly_df = activity.stream_hourly_activity(
        spark, tables(stg_deliveries=staged), batches=2
    )
    assert collect_formatted_rows(hourly_df) == [
        (NOON, 3, 2, 1, 1),
        (NOON + HOUR, 1, 1, 1, 0),
    ]
