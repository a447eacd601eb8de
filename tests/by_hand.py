"""Row-by-row reference settlement using exact arithmetic, independent of the library code."""

import json
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

FIELDS = "order_id order_ts delivery_id courier_id address delivery_ts rate sum tip_sum".split()
TOO_LARGE = 10**12


def round_half_up(value, places=0):
    units = int(abs(Fraction(value)) * 10**places + Fraction(1, 2))
    return Decimal(units if value >= 0 else -units).scaleb(-places)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def get_latest_deliveries(staged_rows):
    def recency_key(row):
        tiebreakers = [(row[name] is not None, row[name]) for name in FIELDS]
        return row["delivery_ts"], row["loaded_at"], tiebreakers

    return [
        max(rows, key=recency_key)
        for rows in group_by(staged_rows, lambda r: r["delivery_id"]).values()
    ]


def parse_field(record, name):
    value = record.get(name, 0 if name in ("sum", "tip_sum") else None)
    if name.endswith("_ts"):
        assert re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", value)
        return datetime.fromisoformat(value)
    if name not in ("rate", "sum", "tip_sum"):
        assert isinstance(value, str)
        return value
    if name == "rate" and value is None:
        return None
    assert type(value) in (int, Decimal) or re.fullmatch(r"-?\d+(\.\d+)?", value)
    number = Decimal(value)
    if name == "rate":
        assert number == int(number) and -(2**31) <= number < 2**31
        return int(number)
    assert abs(round_half_up(number, 2)) < TOO_LARGE
    return round_half_up(number, 2)


def parse_valid_records(response):
    """Return the valid records in a response, or ``None`` if it failed or is malformed."""
    try:
        elements = json.loads(response["body"], parse_float=Decimal)
    except (TypeError, ValueError):
        return None
    if response["http_status"] != 200 or not isinstance(elements, list):
        return None
    field_names = FIELDS if response["feed"] == "deliveries" else ["_id", "name"]
    records = []
    for element in elements:
        try:
            records.append({name: parse_field(element, name) for name in field_names})
        except (AssertionError, AttributeError, TypeError, ValueError):
            continue
    return records


class ReferenceWarehouse:
    """In-memory reference warehouse that starts empty and uses the feeds' natural keys."""

    def __init__(self):
        self.staged = []
        self.names = {}
        self.orders = {}
        self.facts = {}
        self.ledger = {}

    def list_couriers(self, couriers):
        for courier_id, rows in group_by(couriers, lambda row: row["_id"]).items():
            self.names.setdefault(courier_id, min(row["name"] for row in rows))

    def run(self, responses):
        pages_by_feed = group_by(responses, lambda response: response["feed"])
        courier_pages = [
            parse_valid_records(page) for page in pages_by_feed["couriers"]
        ]
        if None not in courier_pages:
            self.list_couriers(sum(courier_pages, []))
        watermark = max(
            (row["delivery_ts"] for row in self.staged), default=datetime(2022, 6, 1)
        )
        seen_versions = {tuple(row[name] for name in FIELDS) for row in self.staged}
        for page in pages_by_feed["deliveries"]:
            for record in parse_valid_records(page) or []:
                version = tuple(record.values())
                if (
                    record["delivery_ts"] >= watermark.replace(microsecond=0)
                    and version not in seen_versions
                ):
                    seen_versions.add(version)
                    self.staged.append(record | {"loaded_at": page["run_ts"]})
        self.settle()

    def settle(self):
        for order_id, rows in group_by(
            get_latest_deliveries(self.staged), lambda r: r["order_id"]
        ).items():
            earliest = min(rows, key=lambda row: (row["order_ts"], row["delivery_id"]))
            courier_id = earliest["courier_id"]
            order_ts = earliest["order_ts"]
            if courier_id in self.names and 2022 <= order_ts.year <= 2499:
                self.orders.setdefault(
                    order_id, (courier_id, order_ts.year, order_ts.month)
                )
            ratings = [row["rate"] for row in rows if row["rate"] is not None]
            rating = (
                int(round_half_up(Fraction(sum(ratings), len(ratings))))
                if ratings
                else None
            )
            fact = (
                sum(row["sum"] for row in rows),
                sum(row["tip_sum"] for row in rows),
                rating,
            )
            if order_id in self.orders and all(
                0 <= (value or 0) < TOO_LARGE for value in fact
            ):
                self.facts.setdefault(order_id, fact)
        for key, order_ids in group_by(self.facts, self.orders.get).items():
            if row := self.priced(key, *zip(*map(self.facts.get, order_ids))):
                self.ledger[key] = row

    def priced(self, key, totals, tips, ratings):
        non_null_ratings = [rating for rating in ratings if rating is not None]
        if not non_null_ratings or len(self.names[key[0]]) > 50:
            return None
        avg_rating = Fraction(sum(non_null_ratings), len(non_null_ratings))
        orders_total = sum(totals)
        tier = sum(10 * avg_rating >= threshold for threshold in (40, 45, 49))
        base_pay = max(
            orders_total * (5, 7, 8, 10)[tier] / 100, (100, 150, 175, 200)[tier]
        )
        measures = {
            "orders_total_sum": orders_total,
            "rate_avg": round_half_up(avg_rating, 2),
            "order_processing_fee": round_half_up(orders_total / 4, 2),
            "courier_order_sum": round_half_up(base_pay, 2),
            "courier_tips_sum": sum(tips),
            "courier_reward_sum": round_half_up(base_pay + sum(tips) * 95 / 100, 2),
        }
        if max(measures.values()) >= TOO_LARGE:
            return None
        key_fields = dict(
            zip(("object_id", "settlement_year", "settlement_month"), key)
        )
        return (
            key_fields
            | {"courier_name": self.names[key[0]], "orders_count": len(totals)}
            | measures
        )
