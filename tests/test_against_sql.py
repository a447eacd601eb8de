"""Compare SQL-expressible jobs with their reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, collect_dicts, run_sql
from wagewheel.audits import constraints, feeds, history, reconciliation
from wagewheel.audits import sql as audit_sql
from wagewheel.marts import couriers, estimates, finance, payouts, sales
from wagewheel.marts import sql as mart_sql
from wagewheel.plans import (
    dimensions,
    facts,
    keys,
    ledger,
    repair,
    settlement,
    staging,
    upkeep,
)
from wagewheel.plans import sql as load_sql
from wagewheel.sources import archive
from wagewheel.sources import sql as source_sql
from wagewheel.streaming import activity, ingest
from wagewheel.streaming import ledger as live_ledger
from wagewheel.streaming import sql as stream_sql

FULL_RESULT_QUERIES = {
    settlement.settlement_daily_run: load_sql.LEDGER_AFTER_DAILY_RUN,
    staging.stg_restaurants_refresh: load_sql.RESTAURANT_SNAPSHOT,
    staging.stg_couriers_refresh: load_sql.COURIER_SNAPSHOT,
    staging.stg_deliveries_append: load_sql.DELIVERY_INCREMENT,
    ledger.courier_ledger_upsert: load_sql.UPSERTED_LEDGER,
    upkeep.warehouse_init: load_sql.TABLE_INVENTORY,
    settlement.settlement_run_restart: load_sql.GROWTH_IN_DAILY_RUN,
    settlement.ledger_rebuild_from_staging: load_sql.REBUILT_LEDGER,
    payouts.courier_month_tiers: mart_sql.PAY_EXPLAINED,
    payouts.ledger_per_order_floor: mart_sql.PER_ORDER_LEDGER,
    payouts.payout_by_tariff: mart_sql.PAY_UNDER_EACH_TARIFF,
    facts.fct_sales_restate: load_sql.FACT_CORRECTIONS,
    repair.detail_layer_dedup: load_sql.MERGED_FACTS,
    archive.raw_history_archive: source_sql.RESPONSE_DIGESTS,
    staging.delivery_records_decode: load_sql.DELIVERY_RECORDS,
    staging.feed_quarantine: load_sql.FEED_REJECTS,
    feeds.feed_schema_drift: audit_sql.FIELDS_SENT,
    feeds.feed_run_health: audit_sql.RUN_HEALTH,
    history.load_audit: audit_sql.STAGING_LOADS,
    feeds.deliveries_missed_by_watermark: audit_sql.MISSED_DELIVERIES,
    staging.deliveries_current: load_sql.CURRENT_DELIVERIES,
    history.delivery_revisions: audit_sql.REVISIONS,
    feeds.courier_name_history: audit_sql.COURIER_NAMES_OVER_TIME,
    reconciliation.dimension_drift: audit_sql.DIMENSION_CHANGES,
    constraints.staging_constraint_check: audit_sql.STAGED_VIOLATIONS,
    constraints.business_key_duplicates: audit_sql.DUPLICATE_KEYS,
    constraints.foreign_key_orphans: audit_sql.ORPHANS,
    constraints.ledger_amount_audit: audit_sql.LEDGER_VIOLATIONS,
    reconciliation.unknown_courier_deliveries: audit_sql.UNKNOWN_COURIER_ACTIVITY,
    reconciliation.layer_reconciliation: audit_sql.MONTHLY_LAYER_RECONCILIATION,
    reconciliation.ledger_adjustments: audit_sql.REWARD_ADJUSTMENTS,
    history.source_totals_as_of: audit_sql.TOTALS_AT_MONTH_CLOSE,
    keys.order_surrogate_keys: load_sql.ORDER_KEYS,
    sales.order_facts_wide: mart_sql.WIDE_FACTS,
    finance.settlement_totals: mart_sql.LEDGER_TOTALS,
    finance.courier_statements: mart_sql.PAY_STATEMENTS,
    payouts.courier_tier_transitions: mart_sql.TIER_MOVES,
    finance.top_couriers_by_month: mart_sql.LARGEST_TRANSFERS,
    couriers.rating_rounding_effect: mart_sql.TWO_STEP_AND_PLAIN_RATINGS,
    couriers.shared_order_attribution: mart_sql.SHARED_ORDERS,
    sales.daily_sales_mart: mart_sql.DAILY_SALES,
    payouts.payout_accrual_by_day: mart_sql.DAILY_ACCRUALS,
    couriers.courier_delivery_times: mart_sql.DELIVERY_TIMES,
    couriers.courier_peak_load: mart_sql.PEAK_LOADS,
    ingest.stream_responses_to_staging: stream_sql.STAGED_RECORDS,
    ingest.stream_drop_resent: stream_sql.DISTINCT_DELIVERY_VERSIONS,
    live_ledger.stream_courier_ledger: load_sql.REBUILT_LEDGER,
    activity.stream_hourly_activity: stream_sql.HOURLY_ACTIVITY,
    activity.stream_courier_shifts: stream_sql.SHIFTS,
    couriers.courier_handover_groups: mart_sql.LINKED_COURIERS,
    estimates.approx_frequent_addresses: mart_sql.FREQUENT_ADDRESSES,
    constraints.stored_constraint_check: audit_sql.STORED_VIOLATIONS,
    feeds.restaurant_name_history: audit_sql.RESTAURANT_NAMES_OVER_TIME,
    payouts.courier_tier_headroom: mart_sql.DISTANCE_TO_OTHER_TIERS,
}
# Loads that return their inserted rows: (reference SQL, target table, *extra surrogate keys).
INSERT_QUERIES = {
    dimensions.dm_courier_load: (load_sql.NEW_COURIERS, "dm_courier"),
    dimensions.dm_restaurants_load: (load_sql.NEW_RESTAURANTS, "dm_restaurants"),
    dimensions.dm_timestamps_load: (load_sql.NEW_ORDER_TIMES, "dm_timestamps"),
    dimensions.dm_delivery_load: (
        load_sql.NEW_DELIVERIES,
        "dm_delivery",
        "timestamp_id",
    ),
    dimensions.dm_orders_load: (
        load_sql.NEW_ORDERS,
        "dm_orders",
        "courier_id",
        "timestamp_id",
    ),
    facts.fct_sales_load: (load_sql.NEW_FACTS, "fct_sales"),
    ingest.stream_courier_dimension: (stream_sql.FIRST_LISTED_COURIERS, "dm_courier"),
}


@pytest.fixture(scope="module")
def started(spark, source, request):
    """Yield a future per selected job. Jobs run concurrently, as one leaves most cores idle."""
    tests = [test for test in request.session.items if test.module is request.module]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {
        job: pool.submit(lambda job: collect_dicts(job(spark, source)), job)
        for job in jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", FULL_RESULT_QUERIES)
def test_result_matches_sql(started, source, job):
    assert_same_rows(started[job].result(), run_sql(source, FULL_RESULT_QUERIES[job]))


@pytest.mark.parametrize("job", INSERT_QUERIES)
def test_inserted_rows_match_sql_and_have_new_ids(started, source, job):
    statement, target, *foreign_keys = INSERT_QUERIES[job]
    inserted = [
        {name: row[name] for name in row.keys() - foreign_keys}
        for row in started[job].result()
    ]
    ids = {row.pop("id") for row in inserted}
    (max_id_row,) = run_sql(
        source, f"SELECT coalesce(max(id), 0) AS last FROM {target}"
    )

    assert_same_rows(inserted, run_sql(source, statement))
    assert len(ids) == len(inserted)
    assert all(new_id > max_id_row["last"] for new_id in ids)
