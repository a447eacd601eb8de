"""Tests for payment runs against a reference ledger rebuilt at each monthly close."""

from datetime import date, datetime

from tests.by_hand import ReferenceWarehouse, group_by
from tests.support import (
    NOON,
    assert_same_rows,
    make_delivery,
    read_rows,
    collect_dicts,
    collect_sorted_tuples,
)
from wagewheel.marts.payments import courier_payment_runs


def next_month_start(year, month):
    return date(year + month // 12, month % 12 + 1, 1)


def compute_expected_payments(staged, couriers):
    earned, paid = {}, {}
    for close_date in sorted(
        {next_month_start(*row["loaded_at"].timetuple()[:2]) for row in staged}
    ):
        reference = ReferenceWarehouse()
        reference.list_couriers(couriers)
        reference.staged = [
            row for row in staged if row["loaded_at"].date() < close_date
        ]
        reference.settle()
        rewards = {
            key: row["courier_reward_sum"] for key, row in reference.ledger.items()
        }
        closed_keys = group_by(
            (k for k in rewards if next_month_start(*k[1:]) <= close_date),
            lambda k: k[0],
        )
        for courier in {*closed_keys, *earned}:
            rewards_by_close = {
                next_month_start(*key[1:]): rewards[key] for key in closed_keys[courier]
            }
            total = sum(rewards_by_close.values())
            reward = rewards_by_close.get(close_date, 0)
            transfer = max(total - paid.get(courier, 0), 0)
            paid[courier] = paid.get(courier, 0) + transfer
            yield {
                "object_id": courier,
                "close_date": close_date,
                "month_reward": reward,
                "correction": total - reward - earned.get(courier, 0),
                "earned_to_date": total,
                "transfer": transfer,
                "overpaid": paid[courier] - total,
            }
            earned[courier] = total


def test_payments_match_reference_at_each_close(spark, source):
    inputs = read_rows(source, "stg_deliveries"), read_rows(source, "stg_couriers")
    assert_same_rows(
        collect_dicts(courier_payment_runs(spark, source)),
        [*compute_expected_payments(*inputs)],
    )


def test_overpayment_is_deducted_and_rerun_is_idempotent(spark, tables, root):
    june = datetime(2023, 6, 1)
    july = NOON.replace(month=7)
    staged = [
        make_delivery(1, sum=5000),
        make_delivery(1, sum=3000, loaded_at=june),
        make_delivery(2, sum=2500, order_ts=july, loaded_at=july),
    ]
    source = tables(stg_deliveries=staged, stg_couriers=[("ann", "Ann")])
    for _ in range(2):
        assert collect_sorted_tuples(courier_payment_runs(spark, source, root)) == [
            ("ann", date(2023, 6, 1), 500, 0, 500, 500, 0),
            ("ann", date(2023, 7, 1), 0, -200, 300, 0, 200),
            ("ann", date(2023, 8, 1), 250, 0, 550, 50, 0),
        ]
