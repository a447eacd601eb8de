"""Tests for feed decoding, staging and archiving. Malformed bodies and records are synthetic."""

import hashlib
import json
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pytest

from tests.support import (
    MAX_AMOUNT,
    NOON,
    as_record,
    make_delivery,
    responses,
    collect_dicts,
    collect_sorted_tuples,
)
from wagewheel.audits.feeds import feed_run_health, feed_schema_drift
from wagewheel.operators.screening import ConstraintViolation
from wagewheel.plans import recovery, staging
from wagewheel.schema import API_RESPONSES, STG_COURIERS
from wagewheel.sources.archive import (
    archive_responses,
    raw_history_archive,
    read_archive,
)
from wagewheel.sources.feeds import decode, read_page_files
from wagewheel.sources.hard_pages import split_page
from wagewheel.sources.warehouse import open_tables

DAY = timedelta(days=1)
BAD = "bad_value"
# Each case is (field, raw JSON or None if absent, expected value or rejection reason).
FIELD_CASES = [
    ("order_id", '""', ""),
    ("order_id", r'"\u0416\ud83d\ude00\n"', "Ж😀\n"),
    ("order_id", "12", BAD),
    ("order_id", '["a"]', BAD),
    ("order_id", "null", "null_field"),
    ("order_id", None, "missing_field"),
    ("order_id", '1, "order_id": "last"', "last"),
    ("order_id", '"first", "order_id": 1', BAD),
    (
        "order_id",
        '"kept", "ORDER_ID": "no", "extra": {"order_id": 1, "order_id": 2}',
        "kept",
    ),
    ("order_ts", '"2023-03-12 02:30:00.5"', datetime(2023, 3, 12, 2, 30, 0, 500000)),
    (
        "order_ts",
        '"2024-02-29 23:59:59.999999"',
        datetime(2024, 2, 29, 23, 59, 59, 999999),
    ),
    ("order_ts", '"2023-02-29 10:00:00"', BAD),
    ("order_ts", '"2023-01-01 24:00:00"', BAD),
    ("order_ts", '"2023-01-01 23:59:60"', BAD),
    ("order_ts", '"0000-01-01 10:00:00"', BAD),
    ("order_ts", '"2023-01-01T10:00:00"', BAD),
    ("order_ts", '"2023-01-01 10:00:00.1234567"', BAD),
    ("order_ts", r'"2023-01-01 10:00:00\n"', BAD),
    ("order_ts", '"21:30"', BAD),
    ("rate", None, None),
    ("rate", "null", None),
    ("rate", '"-4"', -4),
    ("rate", "5.0", 5),
    ("rate", "2147483647", 2147483647),
    ("rate", "2147483648", BAD),
    ("rate", "4.5", BAD),
    ("rate", "4.99999999999999999999e0", BAD),
    ("rate", "5." + "0" * 60 + "1", BAD),
    ("rate", "50E-1", 5),
    ("rate", "true", BAD),
    ("rate", '" 5"', BAD),
    ("rate", '""', BAD),
    ("sum", None, 0),
    ("sum", "null", "null_field"),
    ("sum", "1.005", Decimal("1.01")),
    ("sum", '"-0.005"', Decimal("-0.01")),
    ("sum", "0.004999999999999999999999", 0),
    ("sum", "1.5e3", 1500),
    ("sum", "4.9999999999999999999e-3", 0),
    ("sum", "0.004" + "9" * 60, 0),
    ("sum", "-5e-3", Decimal("-0.01")),
    ("sum", "0e" + "9" * 30, 0),
    ("sum", "1e-400", 0),
    ("sum", "999999999999.994", MAX_AMOUNT),
    ("sum", "999999999999.995", BAD),
    ("sum", "1e400", BAD),
    ("sum", "9" * 2000, BAD),
    ("sum", '"1e3"', BAD),
    ("sum", '"NaN"', BAD),
    ("sum", "false", BAD),
]
NOT_ARRAYS = [
    None,
    "",
    "null",
    "{}",
    '"[]"',
    "[",
    "[1,]",
    "['a']",
    "[NaN]",
    "[01]",
    '["a\tb"]',
]
NOT_ARRAYS += ["[] x", "[]]", "[],[]", "[][]", "[],[0]]", "/* */[]"]


def read_decoded_responses(spark, source):
    return decode(open_tables(spark, source).read(API_RESPONSES))


@pytest.mark.parametrize("in_one_page", [True, False])
def test_fields_are_parsed_strictly(spark, tables, in_one_page):
    """Most cases use Spark's parser on their own; combined in one page, they need the fallback."""

    def make_record_json(field, text):
        other_fields = {
            name: value
            for name, value in as_record(make_delivery(1)).items()
            if name != field
        }
        return json.dumps(other_fields)[:-1] + (
            "}" if text is None else f', "{field}": {text}}}'
        )

    records = [make_record_json(field, text) for field, text, _ in FIELD_CASES]
    bodies = [
        f" [{page}]\n" for page in ([", ".join(records)] if in_one_page else records)
    ]
    source = tables(
        api_responses=responses(*(("deliveries", NOON, body) for body in bodies))
    )
    rows = (
        read_decoded_responses(spark, source)
        .orderBy("response_id", "record_pos")
        .collect()
    )

    actual = [
        (f, text, row.reason or row[f]) for (f, text, _), row in zip(FIELD_CASES, rows)
    ]
    assert actual == FIELD_CASES
    assert all(
        row.field == case[0] for case, row in zip(FIELD_CASES, rows) if row.reason
    )


def test_rejects_bodies_that_are_not_valid_json_arrays(spark, tables):
    source = tables(
        api_responses=responses(*(("couriers", NOON, body) for body in NOT_ARRAYS))
    )
    rows = read_decoded_responses(spark, source).orderBy("response_id").collect()
    assert [(r.record_pos, r.reason, r.content) for r in rows] == [
        (-1, "not_array", body) for body in NOT_ARRAYS
    ]


@pytest.mark.parametrize("feed", ["couriers", "restaurants"])
def test_deeply_nested_or_long_named_extra_field_drops_no_records(spark, tables, feed):
    nested_json = '[{"a":' * 50_000 + "1" + "}]" * 50_000
    long_name = "n" * 60_000
    record_without_name = f'{{"_id": "c", "x": {nested_json}}}'
    bodies = [
        f'[{{"_id": "a", "x": {nested_json}, "name": "A"}}, {nested_json}, {record_without_name}]',
        f'[{{"_id": "b", "{long_name}": 1, "name": "B"}}]',
        f'[{{"_id": "d", "name": "D", "x": {nested_json.replace("1", "1,")}}}]',
    ]
    source = tables(api_responses=responses(*((feed, NOON, body) for body in bodies)))
    rows = (
        read_decoded_responses(spark, source)
        .orderBy("response_id", "record_pos")
        .collect()
    )
    assert [(row.reason or row.name, row.content) for row in rows] == [
        ("A", None),
        ("not_object", nested_json),
        ("missing_field", record_without_name),
        ("B", None),
        ("not_array", bodies[2]),
    ]
    extra_fields_df = feed_schema_drift(spark, source).filter("NOT is_expected")
    assert collect_sorted_tuples(extra_fields_df, "field", "json_type") == [
        (long_name, "number"),
        ("x", "array"),
    ]


def test_fallback_parser_matches_json_loads(spark):
    def try_parse_json(body):
        try:
            return json.loads(body)
        except ValueError:
            return None

    tokens = ("[", "]", "{", "}", ",", ":", '"a"', "1", '"a":1', "[]")
    bodies = [
        f"[{' '.join(sequence)}]"
        for n in range(6)
        for sequence in product(tokens, repeat=n)
    ]
    df = spark.createDataFrame(pa.table({"body": bodies}))
    split_pages = (
        df.select(split_page(df.body)["content"]).toArrow().column(0).to_pylist()
    )
    assert [page and [*map(json.loads, page)] for page in split_pages] == [
        *map(try_parse_json, bodies)
    ]


def test_quarantine_preserves_content_and_is_idempotent(spark, tables, root):
    page = [None, '{"_id": "a", "name": "b"}', {"_id": "a", "name": "b"}, {"name": 1}]
    pages = responses(("couriers", NOON, page), ("couriers", NOON, "no", 503))
    source = tables(api_responses=pages)
    for _ in range(2):
        staging.feed_quarantine(spark, source, root)
    quarantine_df = open_tables(spark, root).read(staging.FEED_QUARANTINE)
    assert collect_sorted_tuples(quarantine_df, "record_pos", "reason", "content") == [
        (-1, "http_error", "no"),
        (0, "not_object", "null"),
        (1, "not_object", json.dumps(page[1])),
        (3, "missing_field", '{"name":1}'),
    ]


def test_schema_drift_counts_last_value_of_duplicate_key(spark, tables):
    source = tables(
        api_responses=responses(("couriers", NOON, '[{"a.b": 1, "a.b": [], "": 1e9}]'))
    )
    assert collect_sorted_tuples(
        feed_schema_drift(spark, source), "field", "json_type", "record_count"
    ) == [
        ("", "number", 1),
        ("a.b", "array", 1),
    ]


def test_snapshot_is_preserved_for_every_outage_type(spark, tables):
    couriers = [{"_id": "new", "name": "New"}]
    pages = responses(
        ("couriers", NOON, None, None),
        ("couriers", NOON + DAY, couriers),
        ("couriers", NOON + DAY, "[{", 200),
        ("couriers", NOON + 2 * DAY, []),
        ("couriers", NOON + 3 * DAY, [{"id": "new", "title": "New"}]),
    )
    source = tables(api_responses=pages, stg_couriers=[("old", "Old")])

    assert collect_sorted_tuples(staging.stg_couriers_refresh(spark, source)) == [
        ("old", "Old")
    ]
    statuses = [
        row.status for row in feed_run_health(spark, source).orderBy("run_ts").collect()
    ]
    assert statuses == ["down", "partial", "empty", "unreadable"]


def test_strict_staging_raises_on_invalid_record(spark, tables, warehouse):
    source = tables(
        api_responses=responses(("couriers", NOON, [{"_id": "a", "name": "A"}, 7]))
    )
    with pytest.raises(ConstraintViolation), warehouse.run(
        "strict", strict=True
    ) as run:
        staging.stage_feeds(run, open_tables(spark, source).read(API_RESPONSES))
    assert warehouse.published().read(STG_COURIERS).isEmpty()


def test_incremental_append_truncates_watermark_to_seconds_and_is_idempotent(
    spark, tables, root
):
    def make_delivery_at(delivery_id, microseconds):
        return make_delivery(
            delivery_id,
            delivery_ts=NOON + timedelta(microseconds=microseconds),
            rate=None,
        )

    page = [
        as_record(row)
        for row in (
            make_delivery_at("before", -1),
            make_delivery_at("on", 0),
            make_delivery_at("staged", 640000),
        )
    ]
    pages = responses(
        ("deliveries", NOON + 2 * DAY, page), ("deliveries", NOON + DAY, page)
    )
    source = tables(
        api_responses=pages, stg_deliveries=[make_delivery_at("staged", 640000)]
    )

    appended_df = staging.stg_deliveries_append(spark, source, root)
    assert collect_sorted_tuples(appended_df, "delivery_id", "loaded_at") == [
        ("on", NOON + DAY)
    ]
    assert staging.stg_deliveries_append(spark, source, root).isEmpty()


def test_saved_page_files_are_read_as_responses(spark, tmp_path):
    run_dir = tmp_path / "couriers" / "20230312T023000"
    run_dir.mkdir(parents=True)
    (run_dir / "0.json").write_text('[{"_id": "a",\n"name": "Я"}]', encoding="utf-8")
    (run_dir / "50.json").write_text("<html>")
    actual = collect_sorted_tuples(
        decode(read_page_files(spark, str(tmp_path))), "run_ts", "name", "reason"
    )
    run_ts = datetime(2023, 3, 12, 2, 30)
    assert actual == [(run_ts, "Я", None), (run_ts, None, "not_array")]


def test_archive_never_modifies_or_duplicates_responses(spark, tables, root):
    first = responses(
        ("couriers", NOON.replace(microsecond=123456), " [\r\n\x00\u2028] ")
    )
    second = responses(("couriers", NOON, "rewritten"), ("deliveries", NOON, ""))
    for batch in (first, second, second):
        raw_history_archive(spark, tables(api_responses=batch), root)
    assert collect_sorted_tuples(read_archive(spark, root)) == [
        (*r.values(),) for r in (first[0], second[1])
    ]


def test_archive_preserves_truncated_utf8_body(spark, root):
    truncated_df = spark.sql(
        """SELECT 1L AS response_id, 'couriers' AS feed, TIMESTAMP_NTZ '2023-05-10' AS run_ts,
                  200 AS http_status, CAST(X'5B22D0' AS string) AS body"""
    )
    archive_responses(truncated_df, root)
    assert read_archive(spark, root).selectExpr("hex(body)").first()[0] == "5B22D0"


def test_archive_round_trips_large_body(spark, tables):
    body = "x" * 25_000_000
    source = tables(api_responses=responses(("restaurants", NOON, body)))
    actual = collect_sorted_tuples(
        raw_history_archive(spark, source), "body_bytes", "body_sha256"
    )
    assert actual == [(len(body), hashlib.sha256(body.encode()).hexdigest())]


def test_records_with_renamed_fields_are_recovered_once_regardless_of_watermark(
    spark, tables, root
):
    def rename_fields(row, **extra_fields):
        aliases = {"courier_id": "courierId", "order_id": "ORDER_ID"}
        return {
            aliases.get(name, name): value for name, value in as_record(row).items()
        } | extra_fields

    old = make_delivery("old", order_ts=NOON - DAY, rate=None)
    staged = make_delivery("staged")
    pages = responses(
        ("deliveries", NOON + DAY, [rename_fields(old)]),
        (
            "deliveries",
            NOON,
            [rename_fields(staged), rename_fields(old), rename_fields(old), 7],
        ),
        ("deliveries", NOON, [rename_fields(make_delivery("both"), courier_id=None)]),
    )
    source = tables(api_responses=pages, stg_deliveries=[staged])
    recovered = collect_dicts(
        recovery.quarantined_deliveries_replay(spark, source, root)
    )
    assert recovered == [
        {"response_id": 2, "record_pos": 1} | old | {"loaded_at": NOON}
    ]
    assert recovery.quarantined_deliveries_replay(spark, source, root).isEmpty()

    output_tables = open_tables(spark, root)
    assert collect_sorted_tuples(output_tables.read(recovery.RECOVERED_RECORDS)) == [
        (1, 0),
        (2, 0),
        (2, 1),
        (2, 2),
    ]
    assert output_tables.read(staging.FEED_QUARANTINE).count() == 6
