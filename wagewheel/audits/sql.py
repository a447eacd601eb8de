"""Reference implementations of the audits in DuckDB SQL, used to verify results in tests."""

from wagewheel.plans.sql import (
    FIELDS,
    MEASURES,
    RECENCY_ORDER,
    ORDERS_CTES,
    PAY,
    WATERMARK,
    latest_rows_cte,
    linked,
    unstaged,
)
from wagewheel.schema import FOREIGN_KEYS, KEYED_TABLES, LEDGER_MEASURES
from wagewheel.sources.sql import DECODED_CTES

RUN_HEALTH = f"""WITH {DECODED_CTES}
SELECT *, (SELECT max(run_ts) FROM health u
           WHERE u.feed = h.feed AND u.run_ts <= h.run_ts AND u.status = 'usable')
    AS last_usable_run_ts
FROM health h"""

FIELDS_SENT = f"""WITH {DECODED_CTES},
named AS (
    SELECT feed, run_ts, record, unnest(list_distinct(json_keys(record))) AS field
    FROM records WHERE json_type(record) = 'OBJECT'),
kinds AS (SELECT *, json_type(record, '$."' || field || '"') AS kind FROM named)
SELECT feed, field, CASE WHEN kind = 'VARCHAR' THEN 'string'
           WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           ELSE lower(kind) END AS json_type,
       count(*) AS record_count, min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts,
       list_contains(string_split(if(feed = 'deliveries', '{FIELDS}', '_id, name'), ', '), field)
           AS is_expected
FROM kinds GROUP BY ALL"""

MISSED_DELIVERIES = f"""WITH {DECODED_CTES}
SELECT *, if(delivery_id IN (SELECT delivery_id FROM stg_deliveries), 'revision', 'new_delivery')
    AS kind
FROM ({unstaged(f"delivery_ts < {WATERMARK}", "first_run_ts")})"""


def _build_name_history_sql(feed: str, key_col: str, name_col: str) -> str:
    return f"""WITH {DECODED_CTES},
runs AS (SELECT run_ts FROM health WHERE feed = '{feed}' AND status = 'usable'),
listed AS (
    SELECT _id, run_ts, min(name) AS name FROM valid SEMI JOIN runs USING (run_ts)
    WHERE feed = '{feed}' GROUP BY ALL),
ended AS (
    SELECT *, (SELECT min(r.run_ts) FROM runs r WHERE r.run_ts > l.run_ts AND NOT EXISTS (
        SELECT 1 FROM listed m WHERE m._id = l._id AND m.name = l.name AND m.run_ts = r.run_ts))
        AS valid_to
    FROM listed l)
SELECT _id AS {key_col}, min(run_ts) AS valid_from, valid_to, name AS {name_col} FROM ended GROUP BY ALL"""


COURIER_NAMES_OVER_TIME = _build_name_history_sql(
    "couriers", "object_id", "courier_name"
)
RESTAURANT_NAMES_OVER_TIME = _build_name_history_sql(
    "restaurants", "restaurant_id", "restaurant_name"
)

STAGING_LOADS = """
WITH reach AS (SELECT loaded_at, max(delivery_ts) AS max_time FROM stg_deliveries GROUP BY ALL),
loads AS (
    SELECT *, coalesce((SELECT date_trunc('second', max(max_time)) FROM reach e
                        WHERE e.loaded_at < r.loaded_at), TIMESTAMP '2022-06-01') AS watermark
    FROM reach r),
staged AS (SELECT *, min(loaded_at) OVER (PARTITION BY delivery_id) AS debut FROM stg_deliveries)
SELECT loaded_at, watermark, count(*) AS row_count, count(DISTINCT delivery_id) AS delivery_count,
       count(DISTINCT delivery_id) FILTER (debut = loaded_at) AS new_deliveries,
       count(*) FILTER (delivery_ts < watermark) AS rows_behind, max_time
FROM staged JOIN loads USING (loaded_at) GROUP BY ALL
"""

_CHANGED = ", ".join(
    f"CASE WHEN {field} IS DISTINCT FROM lag({field}) OVER w THEN '{field}' END"
    for field in FIELDS.split(", ")
)
REVISIONS = f"""
SELECT delivery_id, CAST(row_number() OVER w AS INTEGER) AS version_no, first_loaded_at,
       concat_ws(',', {_CHANGED}) AS changed_fields,
       CAST(sum - lag(sum) OVER w AS DECIMAL(24,2)) AS sum_change,
       CAST(tip_sum - lag(tip_sum) OVER w AS DECIMAL(24,2)) AS tip_change,
       lag(rate) OVER w AS previous_rate, rate
FROM (SELECT {FIELDS}, min(loaded_at) AS first_loaded_at FROM stg_deliveries GROUP BY ALL)
WINDOW w AS (PARTITION BY delivery_id ORDER BY first_loaded_at, delivery_ts, order_id, order_ts,
             courier_id, address, rate NULLS FIRST, sum, tip_sum)
QUALIFY version_no > 1"""

TOTALS_AT_MONTH_CLOSE = f"""
WITH closes AS (
    SELECT DISTINCT CAST(date_trunc('month', loaded_at) + INTERVAL 1 MONTH AS DATE) AS as_of
    FROM stg_deliveries),
known AS (
    SELECT * FROM closes JOIN stg_deliveries ON loaded_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, delivery_id ORDER BY {RECENCY_ORDER}) = 1)
SELECT as_of, date_trunc('month', order_ts)::DATE AS order_month, count(*) AS delivery_count,
       count(rate) AS rated_count, sum(sum)::DECIMAL(24,2) AS total_sum,
       sum(tip_sum)::DECIMAL(24,2) AS tips_sum
FROM known GROUP BY ALL"""


def _build_drift_sql(entity: str, snapshot: str, dimension: str, key_col: str) -> str:
    return f"""
SELECT '{entity}' AS entity, source_id, CASE WHEN stored_name IS NULL THEN 'new'
    WHEN staged_name IS NULL THEN 'gone' ELSE 'renamed' END AS change, staged_name, stored_name
FROM (SELECT _id AS source_id, min(name) AS staged_name FROM {snapshot} GROUP BY ALL)
FULL JOIN (SELECT {key_col} AS source_id, arg_min({entity}_name, id) AS stored_name
           FROM {dimension} GROUP BY ALL) USING (source_id)
WHERE staged_name IS DISTINCT FROM stored_name"""


DIMENSION_CHANGES = f"""{_build_drift_sql("courier", "stg_couriers", "dm_courier", "object_id")}
UNION ALL {_build_drift_sql("restaurant", "stg_restaurants", "dm_restaurants", "restaurant_id")}"""

STAGED_VIOLATIONS = f"""WITH {latest_rows_cte()},
named AS (
    SELECT *, coalesce(
        (SELECT arg_min(courier_name, id) FROM dm_courier WHERE object_id = courier_id),
        (SELECT min(name) FROM stg_couriers WHERE _id = courier_id)) AS courier_name
    FROM latest)
SELECT * FROM (
    SELECT delivery_id, unnest([
        CASE WHEN year(order_ts) NOT BETWEEN 2022 AND 2499 THEN 'year_range' END,
        CASE WHEN rate IS NULL THEN 'null_rate' WHEN rate < 0 THEN 'negative_rate' END,
        CASE WHEN sum < 0 THEN 'negative_sum' END,
        CASE WHEN tip_sum < 0 THEN 'negative_tip' END,
        CASE WHEN courier_name IS NULL THEN 'unknown_courier'
             WHEN length(courier_name) > 50 THEN 'name_length' END]) AS rule, order_id, courier_id
    FROM named)
WHERE rule IS NOT NULL"""

_FACT_MEASURES = ("count", "total_sum", "rate", "tip_sum")
_STORED_RULES = [
    *(
        (t.name, f"null_{c}", f"{c} IS NULL")
        for t in KEYED_TABLES
        for c in ("id", *t.required)
    ),
    *(("fct_sales", f"negative_{c}", f"{c} < 0") for c in _FACT_MEASURES),
    *(("dm_courier_ledger", f"negative_{c}", f"{c} < 0") for c in LEDGER_MEASURES),
    ("dm_courier_ledger", "name_length", "length(courier_name) > 50"),
    ("dm_timestamps", "year_range", "year < 2022 OR year > 2499"),
    ("dm_timestamps", "month_range", "month < 1 OR month > 12"),
    ("dm_timestamps", "day_range", "day < 1 OR day > 31"),
]
_STORED_WARNINGS = [
    ("dm_courier", "name_length", "length(courier_name) > 50"),
    ("dm_timestamps", "null_ts", "ts IS NULL"),
    (
        "dm_timestamps",
        "parts_differ",
        """strftime(ts, '%Y %-m %-d %H:%M:%S.%f %Y-%m-%d')
           != concat_ws(' ', year, month, day, time, date)""",
    ),
]
STORED_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, id AS row_id, '{rule}' AS rule, '{severity}' AS severity
        FROM {table} WHERE {predicate}"""
    for severity, rules in (("violation", _STORED_RULES), ("warning", _STORED_WARNINGS))
    for table, rule, predicate in rules
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, min(id) AS first_id, max(id) AS last_id,
        count(*) AS row_count, count(DISTINCT ({", ".join(table.attributes)})) > 1 AS conflicting
        FROM {table.name} WHERE {table.key[0]} IS NOT NULL
        GROUP BY {", ".join(table.key)} HAVING count(*) > 1""" for table in KEYED_TABLES
)

ORPHANS = " UNION ALL ".join(
    f"""SELECT '{child.name}' AS table_name, '{column}' AS column_name, id AS row_id,
        {column} AS missing_id
        FROM {child.name} WHERE {column} NOT IN (SELECT id FROM {parent.name})"""
    for child, column, parent in FOREIGN_KEYS
)

LEDGER_VIOLATIONS = f"""
WITH bands(tier, low, high) AS (VALUES (1, -1e15, 4), (2, 4, 4.5), (3, 4.5, 4.9), (4, 4.9, 1e15))
SELECT * FROM (
    SELECT id, unnest([
        CASE WHEN least({MEASURES}) < 0 THEN 'negative' END,
        CASE WHEN length(courier_name) > 50 THEN 'name_length' END,
        CASE WHEN settlement_year NOT BETWEEN 2022 AND 2499
               OR settlement_month NOT BETWEEN 1 AND 12 THEN 'period' END,
        CASE WHEN order_processing_fee != round(goods * 0.25, 2) THEN 'fee' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM bands WHERE rate_avg BETWEEN low AND high
                              AND courier_order_sum = round({PAY}, 2)) THEN 'pay' END,
        CASE WHEN abs(courier_reward_sum - round(courier_order_sum + courier_tips_sum * 0.95, 2))
                  > 0.01 THEN 'reward' END]) AS rule, courier_id, settlement_year, settlement_month
    FROM (SELECT *, orders_total_sum AS goods FROM dm_courier_ledger))
WHERE rule IS NOT NULL"""

UNKNOWN_COURIER_ACTIVITY = f"""WITH {latest_rows_cte()}
SELECT courier_id, count(*) AS delivery_count, count(DISTINCT order_id) AS order_count,
       sum(sum)::DECIMAL(24,2) AS total_sum, sum(tip_sum)::DECIMAL(24,2) AS tips_sum,
       min(delivery_ts) AS first_delivery_ts, max(delivery_ts) AS last_delivery_ts
FROM latest
WHERE courier_id NOT IN (SELECT _id FROM stg_couriers UNION SELECT object_id FROM dm_courier)
GROUP BY courier_id"""

MONTHLY_LAYER_RECONCILIATION = f"""WITH {latest_rows_cte()}, {ORDERS_CTES}, {linked()},
layers(y, m, a, b, c, d, e, f) AS (
    SELECT year(order_ts), month(order_ts), 1, total_sum, 0, 0, 0, 0 FROM staged_orders
    UNION ALL SELECT settlement_year, settlement_month, 0, 0, count, total_sum, 0, 0 FROM dated
    UNION ALL SELECT 0, 0, 0, 0, count, total_sum, 0, 0 FROM linked ANTI JOIN dated USING (fact_id)
    UNION ALL SELECT settlement_year, settlement_month, 0, 0, 0, 0, orders_count, orders_total_sum
    FROM dm_courier_ledger)
SELECT y::INTEGER AS settlement_year, m::INTEGER AS settlement_month,
       sum(a)::BIGINT AS staged_orders, sum(b)::DECIMAL(24,2) AS staged_sum,
       sum(c)::BIGINT AS fact_orders, sum(d)::DECIMAL(24,2) AS fact_sum,
       sum(e)::BIGINT AS ledger_orders, sum(f)::DECIMAL(24,2) AS ledger_sum,
       sum(a) = sum(c) AND sum(a) = sum(e) AND sum(b) = sum(d) AND sum(b) = sum(f) AS balanced
FROM layers GROUP BY y, m"""

REWARD_ADJUSTMENTS = f"""WITH {linked()}
SELECT courier_id, settlement_year, settlement_month,
       CASE WHEN ratings = 0 THEN 'unrated' WHEN id IS NULL THEN 'unpublished'
            WHEN n IS NULL THEN 'no_facts' ELSE 'changed' END AS status,
       courier_reward_sum AS published_reward,
       CAST({PAY} + tips * 0.95 AS DECIMAL(24,2)) AS computed_reward,
       CAST(computed_reward - coalesce(published_reward, 0) AS DECIMAL(24,2)) AS adjustment
FROM months FULL JOIN dm_courier_ledger USING (courier_id, settlement_year, settlement_month)
WHERE ratings = 0 OR computed_reward IS DISTINCT FROM published_reward"""
