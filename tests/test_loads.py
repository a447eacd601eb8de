"""Tests for individual loads, repairs and checks: keys, quarantine, settings and idempotency."""

import json
from collections import Counter
from datetime import datetime
from operator import itemgetter

import pytest

from tests.support import (
    MAX_AMOUNT,
    NOON,
    make_delivery,
    responses,
    make_timestamp_row,
    collect_sorted_tuples,
)
from wagewheel.audits import constraints, history
from wagewheel.audits.reconciliation import ledger_adjustments
from wagewheel.audits.strict_loads import loads_stop_at_violation
from wagewheel.operators.screening import ConstraintViolation
from wagewheel.plans import dimensions, facts, repair
from wagewheel.plans.ledger import courier_ledger_upsert
from wagewheel.policy import Policy
from wagewheel.schema import (
    COURIER_MONTH,
    DETAIL_TABLES,
    DM_COURIER,
    DM_COURIER_LEDGER,
    FCT_SALES,
    MONTH,
)
from wagewheel.sources.warehouse import Warehouse, open_tables, output_warehouse


@pytest.mark.parametrize(
    "job",
    [
        dimensions.dm_courier_load,
        dimensions.dm_restaurants_load,
        dimensions.dm_timestamps_load,
        dimensions.dm_delivery_load,
        dimensions.dm_orders_load,
        facts.fct_sales_load,
        facts.fct_sales_restate,
    ],
)
def test_load_is_idempotent(spark, odd, root, job):
    assert not job(spark, odd, root).isEmpty()
    assert job(spark, odd, root).isEmpty()


def test_orders_load_uses_lowest_surrogate_keys_and_quarantines_rejects(
    spark, tables, root
):
    old_ts = datetime(2021, 12, 31, 23, 59, 59)
    source = tables(
        stg_deliveries=[
            make_delivery(1),
            make_delivery(2, courier_id="Ann"),
            make_delivery(3, order_ts=old_ts),
        ],
        dm_courier=[(8, "ann", "Later"), (4, "ann", "First")],
        dm_timestamps=[
            make_timestamp_row(7, NOON),
            make_timestamp_row(5, NOON),
            make_timestamp_row(6, old_ts),
        ],
    )
    inserted_df = dimensions.dm_orders_load(spark, source, root)
    assert collect_sorted_tuples(
        inserted_df, "order_id", "courier_id", "timestamp_id"
    ) == [("order-1", 4, 5)]
    rejected_df = open_tables(spark, root).quarantine()
    assert collect_sorted_tuples(rejected_df, "reason") == [
        ("unknown_courier",),
        ("year_range",),
    ]

    inserted_df = dimensions.dm_orders_load(
        spark, source, root, Policy(first_year=2021)
    )
    assert collect_sorted_tuples(inserted_df, "order_id", "timestamp_id") == [
        ("order-3", 6)
    ]


def test_restatement_preserves_ids_and_quarantines_negative_correction(
    spark, tables, root
):
    source = tables(
        stg_deliveries=[
            make_delivery(1, sum=70, rate=None),
            make_delivery(2, tip_sum=-1),
        ],
        dm_orders=[(n, 1, 1, f"order-{n}") for n in (1, 2, 3)],
        fct_sales=[(10 * n, n, 9, 1, 50, 3, 0) for n in (1, 2, 3)],
    )
    facts.fct_sales_restate(spark, source, root)
    output_tables = open_tables(spark, root)
    assert collect_sorted_tuples(output_tables.read(FCT_SALES)) == [
        (10, 1, 9, 1, 70, None, 0),
        (20, 2, 9, 1, 50, 3, 0),
        (30, 3, 9, 1, 50, 3, 0),
    ]
    assert collect_sorted_tuples(output_tables.quarantine(), "reason") == [
        ("negative_tip_sum",)
    ]


def get_rejected_ledger_keys(spark, root):
    rejected_df = (
        open_tables(spark, root).quarantine().filter("table_name = 'dm_courier_ledger'")
    )
    return {
        itemgetter(*COURIER_MONTH)(json.loads(row.content))
        for row in rejected_df.collect()
    }


def test_dedup_yields_unique_keys_adds_no_orphans_and_is_idempotent(spark, odd, root):
    def find_orphans(location):
        orphans_df = constraints.foreign_key_orphans(spark, location)
        return set(
            collect_sorted_tuples(orphans_df, "table_name", "column_name", "row_id")
        )

    def collect_tables(location):
        stored_tables = open_tables(spark, location)
        detail_tables = (*DETAIL_TABLES, repair.REPLACED_IDS)
        return [
            collect_sorted_tuples(stored_tables.read(table))
            for table in (DM_COURIER_LEDGER, *detail_tables)
        ]

    repair.detail_layer_dedup(spark, odd, root)
    repaired = collect_tables(root)
    rejected_months = {key[1:] for key in get_rejected_ledger_keys(spark, root)}
    unmerged_rows = {
        ("dm_courier_ledger", "courier_id", r[0])
        for r in repaired[0]
        if r[3:5] in rejected_months
    }
    assert constraints.business_key_duplicates(spark, root).isEmpty()
    assert find_orphans(root) <= find_orphans(odd) | unmerged_rows
    assert sum(map(len, repaired[1:])) == sum(map(len, collect_tables(odd)[1:]))

    repair.detail_layer_dedup(spark, odd, root)
    assert collect_tables(root) == repaired


def paid(row_id, courier_id, month, goods=1000, rating=5, pay=200):
    return (
        row_id,
        courier_id,
        f"Ann {courier_id}",
        2023,
        month,
        1,
        goods,
        rating,
        250,
        pay,
        0,
        pay,
    )


DUPLICATE_COURIER_TABLES = {
    "dm_courier": [(1, "ann", "Ann"), (2, "ann", "Ann")],
    "dm_timestamps": [make_timestamp_row(1, NOON)],
}


def test_repair_pays_duplicated_courier_once(spark, tables, root):
    march_rows = [paid(5, 2, 3, rating=3, pay=100), paid(6, 1, 3)]
    source = tables(
        **DUPLICATE_COURIER_TABLES,
        stg_deliveries=[make_delivery(1, sum=4000)],
        dm_orders=[(1, 1, 1, "order-1"), (2, 2, 1, "order-1"), (3, 2, 1, "order-3")],
        fct_sales=[(n, n, 1, 1, 1000, 5, 0) for n in (1, 2, 3)],
        dm_courier_ledger=[
            *march_rows,
            paid(1, 1, 4),
            paid(2, 2, 4),
            paid(3, 1, 5),
            paid(4, 2, 5),
        ],
    )
    columns = (
        "settlement_month",
        "orders_total_sum",
        "courier_reward_sum",
        "previous_reward_sum",
    )
    assert collect_sorted_tuples(
        repair.ledger_after_repair(spark, source, root), *columns
    ) == [
        (3, 2000, 150, 300),
        (4, 2000, 200, 400),
        (5, 5000, 500, 400),
    ]
    assert constraints.ledger_amount_audit(spark, root).isEmpty()


def test_merge_overflow_preserves_existing_rows_and_blocks_their_month(
    spark, tables, root
):
    existing_rows = [paid(1, 1, 5, goods=MAX_AMOUNT), paid(2, 2, 5)]
    source = tables(
        **DUPLICATE_COURIER_TABLES,
        dm_orders=[(1, 2, 1, "order-1")],
        fct_sales=[(1, 1, 2, 1, 1000, 5, 0)],
        dm_courier_ledger=existing_rows,
    )
    repair.ledger_after_repair(spark, source, root)
    output_tables = open_tables(spark, root)
    assert collect_sorted_tuples(output_tables.read(DM_COURIER_LEDGER)) == existing_rows
    assert collect_sorted_tuples(output_tables.quarantine(), "reason") == [
        ("overflow_orders_total_sum",),
        ("paid_under_replaced_id",),
    ]


def test_ledger_upsert_after_dedup_pays_each_order_once(spark, tables, root):
    source = tables(
        **DUPLICATE_COURIER_TABLES,
        dm_orders=[(1, 2, 1, "order-1")],
        fct_sales=[(1, 1, 2, 1, 1000, 5, 0)],
        dm_courier_ledger=[paid(7, 2, 5)],
    )
    repair.detail_layer_dedup(spark, source, root)
    settled_df = courier_ledger_upsert(spark, root, root)
    assert collect_sorted_tuples(
        settled_df, "kept_id", "courier_id", "courier_reward_sum"
    ) == [(7, 1, 200)]


def test_repaired_ledger_reconciles_with_facts_unless_quarantined(spark, sample, root):
    keys = collect_sorted_tuples(
        repair.ledger_after_repair(spark, sample, root), "object_id", *MONTH
    )
    courier_ids = dict(
        collect_sorted_tuples(
            open_tables(spark, root).read(DM_COURIER), "object_id", "id"
        )
    )
    duplicate_keys = {
        (courier_ids[key[0]], *key[1:])
        for key, count in Counter(keys).items()
        if count > 1
    }
    assert constraints.business_key_duplicates(spark, root).isEmpty()

    stale_df = ledger_adjustments(spark, root).filter("status != 'no_facts'")
    assert duplicate_keys | set(
        collect_sorted_tuples(stale_df, *COURIER_MONTH)
    ) <= get_rejected_ledger_keys(spark, root)


@pytest.mark.parametrize("ids", [(1, 1), (1, None)])
def test_duplicate_check_raises_on_invalid_surrogate_key(spark, tables, ids):
    source = tables(
        dm_courier=[(row_id, name, name) for row_id, name in zip(ids, "ab")]
    )
    with pytest.raises(ConstraintViolation, match="dm_courier"):
        constraints.business_key_duplicates(spark, source)


def test_constraint_check_raises_or_separates_invalid_rows(spark, tables, root):
    staged = [make_delivery(1, rate=10, sum=0), make_delivery(2, rate=None, sum=-1)]
    source = tables(stg_deliveries=staged, stg_couriers=[("ann", "Ann")])
    with pytest.raises(ConstraintViolation, match="negative_sum"):
        constraints.staging_constraint_check(spark, source, root, strict=True)
    assert not Warehouse(spark, root).exists()

    constraints.staging_constraint_check(spark, source, root)
    output_tables = open_tables(spark, root)
    violation_counts = output_tables.state.reports["deliveries_per_broken_rule"]
    assert collect_sorted_tuples(
        output_tables.read(constraints.VALID_DELIVERIES), "delivery_id"
    ) == [("1",)]
    assert {rule: n for rule, n in violation_counts.items() if n} == {
        "null_rate": 1,
        "negative_sum": 1,
    }


def test_load_audit_has_one_row_per_load_after_rerun(spark, odd, root):
    first_run_rows = collect_sorted_tuples(history.load_audit(spark, odd, root))
    history.load_audit(spark, odd, root)
    assert (
        collect_sorted_tuples(open_tables(spark, root).read(history.LOAD_AUDIT))
        == first_run_rows
    )


def test_each_strict_load_fails_on_its_own_violations_without_publishing(spark, tables):
    superseded = make_delivery(1, order_ts=datetime(2021, 1, 1))
    source = tables(
        api_responses=responses(
            ("restaurants", NOON, [{"_id": "r", "name": "R"}]),
            ("couriers", NOON, [{"_id": "new", "name": "New"}, 7, {}]),
            ("deliveries", NOON, None, 500),
        ),
        stg_couriers=[("bob", "Bob")],
        stg_deliveries=[
            superseded,
            make_delivery(1, rate=None),
            make_delivery(2, courier_id="nobody"),
        ],
        dm_courier=[(1, "ann", "A" * 51)],
        dm_timestamps=[make_timestamp_row(1, NOON)],
        dm_orders=[(1, 1, 1, "order-1"), (2, 1, 1, "settled")],
        fct_sales=[
            (1, 2, 1, 1, 10, 5, 0),
            (2, 9, 1, 1, 10, 5, 0),
            (3, 9, 1, 1, 10, 5, 0),
        ],
    )
    assert collect_sorted_tuples(loads_stop_at_violation(spark, source)) == [
        ("courier_ledger_upsert", "stopped", 3, 0, 0),
        ("dm_courier_load", "published", 0, 1, 2),
        ("dm_delivery_load", "published", 0, 0, 2),
        ("dm_orders_load", "stopped", 1, 2, 2),
        ("dm_restaurants_load", "published", 0, 0, 0),
        ("dm_timestamps_load", "stopped", 1, 1, 1),
        ("fct_sales_load", "stopped", 1, 3, 3),
        ("stg_couriers_refresh", "stopped", 2, 1, 1),
        ("stg_deliveries_append", "stopped", 1, 3, 3),
        ("stg_restaurants_refresh", "published", 0, 0, 1),
    ]


def test_failed_load_reports_violated_rules_and_leaves_published_tables_unchanged(
    spark, odd, root
):
    tables_before = output_warehouse(spark, root, copy_of=odd).published().state.tables
    with pytest.raises(
        ConstraintViolation, match=r"dm_orders .* unknown_courier .* year_range"
    ):
        dimensions.dm_orders_load(spark, odd, root, strict=True)
    assert open_tables(spark, root).state.tables == tables_before
