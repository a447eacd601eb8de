"""Synthetic edge-case data for a small warehouse, including malformed API responses."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import MAX_AMOUNT, as_record, responses, make_timestamp_row

COURIERS = ["ann", "Ann", "ann ", "", "\u00e9", "e\u0301", "\uffff", "😀"]
COURIERS += [f"c{number}" for number in range(16)]
NAMES = ["", " x ", 'a,"b"', "two\nlines", "cr\r\nlf\r", "back\\"]
NAMES += ["Я" * 50, "😀" * 50, "y" * 51, "Z"]
ADDRESSES = ["", " ", "Main St", "main st", "Кафе\nдвор", "x" * 3000]
ADDRESSES += [f"a{number}" for number in range(9)]
RESPONSES_WITHOUT_RECORDS = [("[]",), ("",), (None, None), ("[{}]", 500), ("{}",)]
# Month boundaries, and hours skipped or repeated by DST in the session time zone.
TIMESTAMPS = [
    datetime(2022, 10, 1),
    datetime(2022, 11, 6, 1, 30),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 1, 3, 22),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 6, 30, 23),
]
OUT_OF_RANGE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23),
    datetime(2021, 12, 31),
    datetime(2500, 1, 1),
]
DURATIONS = [timedelta(minutes=m) for m in (-5, 0, 20, 30, 30, 45, 60, 120, 240)] + [
    timedelta(hours=hours, microseconds=1) for hours in (0, 2, 4)
]
RUN_TIMESTAMPS = [datetime(2023, 7, day, 1) for day in (2, 3, 4, 5)]


def make_text_id(number):
    """Return a string ID. Nearby IDs differ only in case, whitespace, quoting or script."""
    suffixes = ["", " ", "a", "A", '"\\', "\n\x00", "\uffff", "😀"]
    return f"{number // len(suffixes) or ''}{suffixes[number % len(suffixes)]}"


def generate_edge_case_tables(seed):
    rng = random.Random(seed)
    choice = rng.choice

    def random_amount():
        if rng.random() < 0.07:
            return choice(
                [Decimal(0), Decimal("-0.01"), Decimal(-500), Decimal(0), MAX_AMOUNT]
            )
        return Decimal(rng.randrange(400_000)).scaleb(-2)

    def random_rating():
        return choice([None, None, -2, -1, 0, 10, 1, 2, 3, *[4] * 8, *[5] * 14])

    def make_staged_delivery(timestamps, first_id):
        base_ts = choice(timestamps) + choice(DURATIONS)
        return {
            "order_id": make_text_id(first_id + rng.randrange(200)),
            "order_ts": (
                choice(OUT_OF_RANGE_TIMESTAMPS) if rng.random() < 0.05 else base_ts
            ),
            "delivery_id": make_text_id(first_id + rng.randrange(400)),
            "courier_id": choice(
                [*COURIERS, *["ann"] * 10, "nobody", f"lone{rng.randrange(99)}"]
            ),
            "address": choice(ADDRESSES),
            "delivery_ts": base_ts + choice(DURATIONS),
            "rate": random_rating(),
            "sum": random_amount(),
            "tip_sum": choice([Decimal(0), random_amount()]),
            "loaded_at": choice([base_ts, choice(timestamps)])
            + timedelta(hours=choice([1, 48, 49])),
        }

    def make_delivery_history(timestamps, count, first_id=0):
        rows = [make_staged_delivery(timestamps, first_id) for _ in range(count)]
        for row in rng.sample(rows, count // 3):
            field, value = choice(
                list(make_staged_delivery(timestamps, first_id).items())
            )
            rows.append(row | {field: value})
        return rows + rng.sample(rows, count // 10) + [rows[0]] * (count // 4)

    def make_snapshot():
        return [
            {"_id": name, "name": choice([*NAMES, *[name] * 20])}
            for name in COURIERS * 2
        ]

    def maybe_corrupt(record):
        field = choice(list(record))
        malformed = [
            None,
            [1],
            "{}",
            *(record | {field: value} for value in (None, {"a": 1}, True)),
        ]
        malformed.append(
            {name.upper() if name == field else name: record[name] for name in record}
        )
        if rng.random() < 0.1:
            return choice(malformed)
        return dict(rng.sample(list(record.items()), len(record)))

    staged = make_delivery_history(TIMESTAMPS, 300)
    pages = [
        ("other", RUN_TIMESTAMPS[0], []),
        ("", RUN_TIMESTAMPS[1], "x"),
        ("a/b=c", RUN_TIMESTAMPS[1], "["),
    ]
    for run_index, run_ts in enumerate(RUN_TIMESTAMPS):
        feed_rows = make_delivery_history(
            [run_ts - timedelta(hours=h) for h in (5, 24, 25)], 60, 100 + 40 * run_index
        )
        feed_rows += rng.sample(staged, 5) + [
            max(staged, key=lambda row: row["delivery_ts"])
        ]
        records = [maybe_corrupt(as_record(row)) for row in feed_rows]
        pages += [("deliveries", run_ts, records[n::3]) for n in (0, 1, 2, 2)]
        pages += [("deliveries", run_ts, *choice(RESPONSES_WITHOUT_RECORDS))]
        for feed in ("couriers", "couriers", "restaurants"):
            pages.append(
                (
                    feed,
                    run_ts,
                    [maybe_corrupt(row) for row in rng.sample(make_snapshot(), 14)],
                )
            )
    pages += [
        ("couriers", RUN_TIMESTAMPS[1], '[{"_id": "cut'),
        ("couriers", RUN_TIMESTAMPS[2], []),
    ]
    pages += [("restaurants", RUN_TIMESTAMPS[3], "<html>", 503)]

    def random_foreign_key(count):
        return 3 * rng.randrange(1, count + 1) - (rng.random() < 0.04)

    def make_rows_with_ids(count, make_row):
        return [(3 * number, *make_row()) for number in range(1, count + 1)]

    def make_stored_timestamp():
        row = make_timestamp_row(
            0,
            choice(TIMESTAMPS[:5] + OUT_OF_RANGE_TIMESTAMPS[1:2])
            + choice(DURATIONS) * choice([1, 1, 40]),
        )
        return [None if rng.random() < 0.04 else value for value in row[1:]]

    def make_fact():
        return (
            random_foreign_key(120),
            random_foreign_key(16),
            choice([0, 1, 1, 1, 2]),
            random_amount(),
            random_rating() or 4,
            random_amount(),
        )

    def random_order_id():
        return make_text_id(rng.randrange(150))

    def make_stored_delivery():
        return (
            random_foreign_key(60),
            make_text_id(rng.randrange(200)),
            choice(ADDRESSES),
        )

    years = [2021, 2022, 2022, 2023]
    months = [0, 1, 10, 11, 12, 13]
    ledger_keys = {
        (random_foreign_key(16), choice(years), choice(months)) for _ in range(120)
    }
    ledger = [
        (
            7 * number,
            courier,
            choice(NAMES),
            year,
            month,
            3,
            choice([random_amount(), Decimal(2000)]),
        )
        + (Decimal(choice(["3.99", "4.00", "4.50", "4.89", "4.90"])), Decimal(500))
        + (
            Decimal(choice([100, 150, 175, 200])),
            Decimal(0),
            choice([random_amount(), Decimal("150.01")]),
        )
        for number, (courier, year, month) in enumerate(sorted(ledger_keys), 1)
    ]
    tiers = [
        ("flat", None, None, "0.0725", "140"),
        ("gaps", "3.00", "4.20", "0.0600", "120"),
        ("gaps", "4.00", "4.50", "0.0775", "165"),
        ("gaps", "4.80", None, "0.1100", "210"),
        ("gaps", None, "3.00", None, "1"),
        ("Gaps", "4.50", "4.00", "0.5000", "1"),
        ("", "-9.99", "9.99", "9.9999", "0"),
        (None, None, None, "0.5000", "1"),
    ]
    return {
        "api_responses": responses(*rng.sample(pages, len(pages))),
        "payout_tiers": [
            (20 - number, name, *(term and Decimal(term) for term in terms))
            for number, (name, *terms) in enumerate(tiers)
        ],
        "stg_restaurants": rng.sample(make_snapshot(), 20),
        "stg_couriers": rng.sample(make_snapshot(), 36),
        "stg_deliveries": rng.sample(staged, len(staged)),
        "dm_courier": make_rows_with_ids(16, lambda: (choice(COURIERS), choice(NAMES))),
        "dm_restaurants": make_rows_with_ids(
            12, lambda: (choice(COURIERS), choice(NAMES))
        ),
        "dm_timestamps": make_rows_with_ids(60, make_stored_timestamp),
        "dm_delivery": make_rows_with_ids(90, make_stored_delivery),
        "dm_orders": make_rows_with_ids(
            120,
            lambda: (random_foreign_key(16), random_foreign_key(60), random_order_id()),
        ),
        "fct_sales": make_rows_with_ids(150, make_fact),
        "dm_courier_ledger": ledger,
    }
