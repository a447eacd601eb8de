"""Helpers for building small test tables and comparing results."""

import json
import math
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from wagewheel.schema import LANDED_TABLES, WAREHOUSE_TABLES

ALL_TABLES = (*LANDED_TABLES, *WAREHOUSE_TABLES)
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(14,2)": pa.decimal128(14, 2),
    "decimal(3,2)": pa.decimal128(3, 2),
    "decimal(5,4)": pa.decimal128(5, 4),
}
NOON = datetime(2023, 5, 10, 12)
MAX_AMOUNT = Decimal("999999999999.99")


def write_rows(path, table, rows):
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **rows):
    for table in ALL_TABLES:
        write_rows(
            Path(folder) / f"{table.name}.parquet", table, rows.pop(table.name, [])
        )
    assert not rows, f"no such tables: {list(rows)}"
    return str(folder)


def read_rows(source, table_name):
    return pq.read_table(f"{source}/{table_name}.parquet").to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=repr)


def run_sql(source, statement):
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            connection.sql(
                f"CREATE VIEW {table.name} AS FROM '{source}/{table.name}.parquet'"
            )
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order and comparing floats with a small tolerance."""

    def sort_key(row):
        non_floats = (
            row[name] for name in sorted(row) if not isinstance(row[name], float)
        )
        return [
            repr(x.normalize() + 0 if isinstance(x, Decimal) else x) for x in non_floats
        ]

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        for name, value in actual_row.items():
            if isinstance(value, float) and isinstance(expected_row[name], float):
                assert math.isclose(
                    value, expected_row[name], rel_tol=1e-9, abs_tol=1e-12
                ), (actual_row, expected_row)
            else:
                assert value == expected_row[name], (name, actual_row, expected_row)


def make_delivery(delivery_id, **overrides):
    """Build a synthetic staging row. By default, each delivery has its own order."""
    order_ts = overrides.get("order_ts", NOON)
    row = {
        "order_id": f"order-{delivery_id}",
        "order_ts": order_ts,
        "delivery_id": str(delivery_id),
        "courier_id": "ann",
        "address": "1 Test Street",
        "delivery_ts": order_ts + timedelta(minutes=30),
        "rate": 5,
        "sum": 1000,
        "tip_sum": 0,
        "loaded_at": NOON + timedelta(days=1),
    } | overrides
    return row | {name: Decimal(row[name]) for name in ("sum", "tip_sum")}


def as_record(row):
    """Convert a staging row to the API feed's record format."""
    fields = {name: value for name, value in row.items() if name != "loaded_at"}
    timestamps = {
        name: fields[name].isoformat(" ") for name in ("order_ts", "delivery_ts")
    }
    return (
        fields | timestamps | {name: float(fields[name]) for name in ("sum", "tip_sum")}
    )


def responses(*pages):
    """Build ``api_responses`` rows from (feed, run_ts, records or raw body[, status]) tuples."""
    return [
        {
            "response_id": response_id,
            "feed": feed,
            "run_ts": run_ts,
            "http_status": status[0] if status else 200,
            "body": json.dumps(body) if isinstance(body, list) else body,
        }
        for response_id, (feed, run_ts, body, *status) in enumerate(pages, 1)
    ]


def make_timestamp_row(row_id, ts):
    return (
        row_id,
        ts,
        ts.year,
        ts.month,
        ts.day,
        ts.strftime("%H:%M:%S.%f"),
        ts.date(),
    )
