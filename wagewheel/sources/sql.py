"""DuckDB reference SQL for feed decoding and archive digests, used to verify results in tests."""

RESPONSE_DIGESTS = """
SELECT response_id, feed, run_ts, http_status,
       strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM api_responses
"""


def _text_expr(field: str) -> str:
    return f"CASE WHEN json_type(record, '$.{field}') = 'VARCHAR' THEN record ->> '$.{field}' END"


def _timestamp_expr(field: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d [0-2]\d:\d\d:\d\d(\.\d{1,6})?"
    return f"""CASE WHEN regexp_full_match({_text_expr(field)}, '{pattern}')
        THEN TRY_CAST({_text_expr(field)} AS TIMESTAMP) END"""


def _number(field: str, pattern: str, data_type: str) -> str:
    return f"""CASE WHEN regexp_full_match(record ->> '$.{field}', '{pattern}')
        THEN TRY_CAST(record ->> '$.{field}' AS {data_type}) END"""


def _money_expr(field: str) -> str:
    amount_expr = _number(field, r"-?\d+(\.\d+)?", "DECIMAL(14,2)")
    return f"CASE WHEN json_exists(record, '$.{field}') THEN {amount_expr} ELSE 0 END"


_RATE = _number("rate", r"-?\d+(\.0+)?", "INTEGER")

# CTEs that decode ``pages`` into ``valid`` records and compute the ``health`` of each run.
DECODED_CTES = f"""
pages AS (
    SELECT *, coalesce(http_status = 200
        AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false) AS good
    FROM api_responses WHERE feed IN ('restaurants', 'couriers', 'deliveries')),
arrays AS (
    SELECT *, json_extract(CASE WHEN good THEN body END, '$[*]') AS elements FROM pages),
records AS (
    SELECT response_id, feed, run_ts, unnest(elements) AS record,
           CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS record_pos
    FROM arrays),
typed AS (
    SELECT *, {_text_expr("_id")} AS _id, {_text_expr("name")} AS name,
           {_text_expr("order_id")} AS order_id, {_timestamp_expr("order_ts")} AS order_ts,
           {_text_expr("delivery_id")} AS delivery_id, {_text_expr("courier_id")} AS courier_id,
           {_text_expr("address")} AS address, {_timestamp_expr("delivery_ts")} AS delivery_ts,
           {_RATE} AS rate, {_money_expr("sum")} AS sum, {_money_expr("tip_sum")} AS tip_sum
    FROM records),
judged AS (
    SELECT *, CASE WHEN json_type(record) != 'OBJECT' THEN NULL
        WHEN feed != 'deliveries'
            THEN CASE WHEN _id IS NULL THEN '_id' WHEN name IS NULL THEN 'name' END
        WHEN order_id IS NULL THEN 'order_id' WHEN order_ts IS NULL THEN 'order_ts'
        WHEN delivery_id IS NULL THEN 'delivery_id' WHEN courier_id IS NULL THEN 'courier_id'
        WHEN address IS NULL THEN 'address' WHEN delivery_ts IS NULL THEN 'delivery_ts'
        WHEN rate IS NULL AND json_type(record, '$.rate') != 'NULL' THEN 'rate'
        WHEN sum IS NULL THEN 'sum' WHEN tip_sum IS NULL THEN 'tip_sum' END AS field
    FROM typed),
valid AS (SELECT * FROM judged WHERE json_type(record) = 'OBJECT' AND field IS NULL),
arrived AS (
    SELECT feed, run_ts, count(*) AS response_count, count(*) FILTER (good) AS good_count,
        (SELECT count(*) FROM records r WHERE r.feed = p.feed AND r.run_ts = p.run_ts)
            AS record_count,
        (SELECT count(*) FROM valid v WHERE v.feed = p.feed AND v.run_ts = p.run_ts)
            AS valid_count
    FROM pages p GROUP BY feed, run_ts),
health AS (
    SELECT *, CASE WHEN good_count = 0 THEN 'down' WHEN good_count < response_count THEN 'partial'
        WHEN record_count = 0 THEN 'empty' WHEN valid_count = 0 THEN 'unreadable'
        ELSE 'usable' END AS status
    FROM arrived)"""
