"""DuckDB reference queries that give the expected output of each load for the tests.

New surrogate keys are arbitrary, so queries for inserted rows omit them.
"""

from wagewheel.schema import WAREHOUSE_TABLES
from wagewheel.sources.sql import DECODED_CTES

FIELDS = "order_id, order_ts, delivery_id, courier_id, address, delivery_ts, rate, sum, tip_sum"
RECENCY_ORDER = """delivery_ts DESC, loaded_at DESC, order_id DESC, order_ts DESC, courier_id DESC,
    address DESC, rate DESC NULLS LAST, sum DESC, tip_sum DESC"""
WATERMARK = """(SELECT coalesce(date_trunc('second', max(delivery_ts)), TIMESTAMP '2022-06-01')
    FROM stg_deliveries)"""
ORDER_RATE = """CAST(sign(sum(rate)) * ((2 * abs(sum(rate)) + count(rate))
    // nullif(2 * count(rate), 0)) AS INTEGER)"""
TIER_SHARE = "([0.05, 0.07, 0.08, 0.10][tier])"
TIER_MINIMUM = "([100, 150, 175, 200][tier])"
PAY = f"greatest({TIER_SHARE} * goods, {TIER_MINIMUM})"
MEASURES = """orders_count, orders_total_sum, rate_avg, order_processing_fee, courier_order_sum,
    courier_tips_sum, courier_reward_sum"""
STORABLE_FACT = """total_sum BETWEEN 0 AND 999999999999.99 AND tip_sum BETWEEN 0 AND 999999999999.99
    AND coalesce(rate, 0) >= 0"""


def tier_expr(rate_sum: str = "sum(rate)", rated_count: str = "count(rate)") -> str:
    return f"""CASE WHEN {rate_sum} < 4 * {rated_count} THEN 1 WHEN 2 * {rate_sum} < 9 * {rated_count} THEN 2
        WHEN 10 * {rate_sum} < 49 * {rated_count} THEN 3 WHEN {rated_count} > 0 THEN 4 END"""


MEAN_RATE = """CAST(CAST(sign(sum(rate)) * ((200 * abs(sum(rate)) + count(rate))
    // nullif(2 * count(rate), 0)) AS BIGINT) * 0.01 AS DECIMAL(14,2))"""


def latest_rows_cte(staging_table: str = "stg_deliveries") -> str:
    return f"""latest AS (SELECT * FROM {staging_table}
        QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY {RECENCY_ORDER}) = 1)"""


# Aggregate ``latest`` by order, taking the courier and order time from its earliest delivery.
ORDERS_CTES = f"""
earliest AS (
    SELECT order_id, courier_id, order_ts FROM latest
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_ts, delivery_id) = 1),
staged_orders AS (
    SELECT * FROM earliest JOIN (
        SELECT order_id, sum(sum) AS total_sum, {ORDER_RATE} AS rate, sum(tip_sum) AS tip_sum
        FROM latest GROUP BY order_id) USING (order_id))"""


def linked(prefix: str = "") -> str:
    """Build the ``linked``, ``dated`` and ``months`` CTEs.

    ``linked`` joins facts to their orders and timestamps, ``dated`` drops those without a
    settlement month, and ``months`` aggregates the rest by courier and month.
    """
    return f"""
linked AS (
    SELECT f.id AS fact_id, f.count, f.total_sum, f.rate, f.tip_sum, o.order_id, o.courier_id,
           t.ts, t.year AS settlement_year, t.month AS settlement_month, t.day, t.date AS order_date
    FROM {prefix}fct_sales f LEFT JOIN {prefix}dm_orders o ON o.id = f.order_id
    LEFT JOIN {prefix}dm_timestamps t ON t.id = o.timestamp_id),
dated AS (SELECT * FROM linked WHERE settlement_year IS NOT NULL AND settlement_month IS NOT NULL),
months AS (
    SELECT courier_id, settlement_year, settlement_month, sum(count) AS n, sum(total_sum) AS goods,
           sum(tip_sum) AS tips, sum(rate) AS stars, count(rate) AS ratings,
           {MEAN_RATE} AS rate_avg, {tier_expr()} AS tier
    FROM dated GROUP BY ALL)"""


def priced(
    couriers_table: str = "dm_courier", months: str = "months", pay: str = PAY
) -> str:
    """Build the ``priced`` CTE: ledger measures for the courier-months that pass validation."""
    return f"""
priced AS (
    SELECT courier_id, courier_name, settlement_year, settlement_month,
           TRY_CAST(n AS INTEGER) AS orders_count,
           TRY_CAST(goods AS DECIMAL(14,2)) AS orders_total_sum, rate_avg,
           TRY_CAST(goods * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
           TRY_CAST({pay} AS DECIMAL(14,2)) AS courier_order_sum,
           TRY_CAST(tips AS DECIMAL(14,2)) AS courier_tips_sum,
           TRY_CAST({pay} + tips * 0.95 AS DECIMAL(14,2)) AS courier_reward_sum
    FROM {months} JOIN {couriers_table} c ON c.id = courier_id
    WHERE length(courier_name) <= 50 AND orders_count >= 0 AND orders_total_sum >= 0
      AND rate_avg >= 0 AND courier_tips_sum >= 0 AND courier_reward_sum >= 0)"""


_MERGED_CTE = """
merged AS (
    SELECT l.id AS kept_id, p.* REPLACE (coalesce(l.courier_name, p.courier_name) AS courier_name)
    FROM priced p LEFT JOIN dm_courier_ledger l
        USING (courier_id, settlement_year, settlement_month)
    UNION ALL
    SELECT * FROM dm_courier_ledger ANTI JOIN priced
        USING (courier_id, settlement_year, settlement_month))"""


def _snapshot_sql(feed: str) -> str:
    latest_run_sql = (
        f"(SELECT max(run_ts) FROM health WHERE feed = '{feed}' AND status = 'usable')"
    )
    return f"""SELECT _id, name FROM valid WHERE feed = '{feed}' AND run_ts = {latest_run_sql}
        UNION ALL SELECT _id, name FROM stg_{feed} WHERE {latest_run_sql} IS NULL"""


def unstaged(condition: str, first_run_alias: str) -> str:
    match_condition = " AND ".join(
        f"s.{column} IS NOT DISTINCT FROM v.{column}" for column in FIELDS.split(", ")
    )
    return f"""SELECT {FIELDS}, min(run_ts) AS {first_run_alias} FROM valid v
        WHERE feed = 'deliveries' AND {condition}
          AND NOT EXISTS (SELECT 1 FROM stg_deliveries s WHERE {match_condition}) GROUP BY ALL"""


def _new_dimension_rows_sql(
    snapshot_table: str, dimension_table: str, key_column: str, name_column: str
) -> str:
    return f"""SELECT _id AS {key_column}, min(name) AS {name_column} FROM {snapshot_table}
        WHERE _id NOT IN (SELECT {key_column} FROM {dimension_table}) GROUP BY _id"""


def _new_timestamps_sql(staging_table: str) -> str:
    return f"""SELECT DISTINCT order_ts AS ts, year(order_ts)::INTEGER AS year,
            month(order_ts)::INTEGER AS month, day(order_ts)::INTEGER AS day,
            strftime(order_ts, '%H:%M:%S.%f') AS time, order_ts::DATE AS date
        FROM {staging_table} ANTI JOIN dm_timestamps t ON t.ts = order_ts
        WHERE year(order_ts) BETWEEN 2022 AND 2499"""


def _new_orders_sql(couriers_table: str) -> str:
    return f"""SELECT order_id, courier_id AS object_id, order_ts AS ts FROM staged_orders
        WHERE order_id NOT IN (SELECT order_id FROM dm_orders)
          AND year(order_ts) BETWEEN 2022 AND 2499
          AND courier_id IN (SELECT object_id FROM dm_courier UNION SELECT _id FROM {couriers_table})"""


def _new_facts_sql(orders_table: str) -> str:
    return f"""SELECT o.id AS order_id, o.courier_id, 1 AS count,
            TRY_CAST(total_sum AS DECIMAL(14,2)) AS total_sum, rate,
            TRY_CAST(tip_sum AS DECIMAL(14,2)) AS tip_sum
        FROM {orders_table} o JOIN staged_orders s ON s.order_id = o.order_id
        WHERE o.id IN (SELECT min(id) FROM {orders_table} GROUP BY order_id) AND {STORABLE_FACT}
          AND o.order_id NOT IN (
              SELECT d.order_id FROM dm_orders d JOIN fct_sales f ON f.order_id = d.id)"""


def _append_rows_sql(table: str, new_rows_sql: str) -> str:
    """Build a query that unions ``table`` with ``new_rows_sql``, assigning non-colliding ids."""
    return f"""SELECT * FROM {table} UNION ALL
        SELECT 4000000000000000000 + row_number() OVER (ORDER BY n), n.* FROM ({new_rows_sql}) n"""


_INCREMENT = unstaged(f"delivery_ts >= {WATERMARK}", "loaded_at")
_NEW_DELIVERIES = """SELECT delivery_id, address, order_ts AS ts FROM latest
    WHERE delivery_id NOT IN (SELECT delivery_id FROM dm_delivery)
      AND year(order_ts) BETWEEN 2022 AND 2499"""

RESTAURANT_SNAPSHOT = f"WITH {DECODED_CTES} {_snapshot_sql('restaurants')}"
COURIER_SNAPSHOT = f"WITH {DECODED_CTES} {_snapshot_sql('couriers')}"
DELIVERY_INCREMENT = f"WITH {DECODED_CTES} {_INCREMENT}"
DELIVERY_RECORDS = f"""WITH {DECODED_CTES}
SELECT response_id, record_pos, run_ts, {FIELDS} FROM valid WHERE feed = 'deliveries'"""
FEED_REJECTS = f"""WITH {DECODED_CTES}
SELECT response_id, -1 AS record_pos, feed, CASE WHEN http_status IS NULL THEN 'no_answer'
    WHEN http_status != 200 THEN 'http_error' ELSE 'not_array' END AS reason, NULL AS field
FROM pages WHERE NOT good
UNION ALL
SELECT response_id, record_pos, feed, CASE WHEN field IS NULL THEN 'not_object'
    WHEN NOT json_exists(record, '$.' || field) THEN 'missing_field'
    WHEN json_type(record, '$.' || field) = 'NULL' THEN 'null_field' ELSE 'bad_value' END, field
FROM judged ANTI JOIN valid USING (response_id, record_pos)"""
CURRENT_DELIVERIES = f"""WITH {latest_rows_cte()}
SELECT latest.*, staged_rows FROM latest JOIN (
    SELECT delivery_id, count(*) AS staged_rows FROM stg_deliveries GROUP BY ALL)
USING (delivery_id)"""

NEW_COURIERS = _new_dimension_rows_sql(
    "stg_couriers", "dm_courier", "object_id", "courier_name"
)
NEW_RESTAURANTS = _new_dimension_rows_sql(
    "stg_restaurants", "dm_restaurants", "restaurant_id", "restaurant_name"
)
NEW_ORDER_TIMES = _new_timestamps_sql("stg_deliveries")
NEW_DELIVERIES = f"WITH {latest_rows_cte()} {_NEW_DELIVERIES}"
NEW_ORDERS = (
    f"WITH {latest_rows_cte()}, {ORDERS_CTES} {_new_orders_sql('stg_couriers')}"
)
NEW_FACTS = f"WITH {latest_rows_cte()}, {ORDERS_CTES} {_new_facts_sql('dm_orders')}"
ORDER_KEYS = """
SELECT order_id, min(id) AS id, false AS is_new
FROM dm_orders SEMI JOIN stg_deliveries USING (order_id) GROUP BY order_id
UNION ALL
SELECT order_id,
       (SELECT coalesce(max(id), 0) FROM dm_orders) + row_number() OVER (ORDER BY order_id), true
FROM (SELECT order_id FROM stg_deliveries EXCEPT SELECT order_id FROM dm_orders)
"""
FACT_CORRECTIONS = f"""WITH {latest_rows_cte()}, {ORDERS_CTES}
SELECT f.id, f.order_id,
       f.total_sum AS old_total_sum, TRY_CAST(s.total_sum AS DECIMAL(14,2)) AS new_total_sum,
       f.rate AS old_rate, s.rate AS new_rate,
       f.tip_sum AS old_tip_sum, TRY_CAST(s.tip_sum AS DECIMAL(14,2)) AS new_tip_sum
FROM fct_sales f JOIN dm_orders o ON o.id = f.order_id
JOIN (SELECT * FROM staged_orders WHERE {STORABLE_FACT}) s ON s.order_id = o.order_id
WHERE f.total_sum != s.total_sum OR f.tip_sum != s.tip_sum OR f.rate IS DISTINCT FROM s.rate"""
MERGED_FACTS = """
WITH couriers AS (SELECT id, min(id) OVER (PARTITION BY object_id) AS kept FROM dm_courier),
times AS (
    SELECT id, min(id) OVER (PARTITION BY ts) AS kept FROM dm_timestamps WHERE ts IS NOT NULL),
order_ids AS (SELECT id, min(id) OVER (PARTITION BY order_id) AS kept FROM dm_orders),
moved AS (
    SELECT f.* REPLACE (coalesce(o.kept, f.order_id) AS order_id,
                        coalesce(c.kept, f.courier_id) AS courier_id)
    FROM fct_sales f LEFT JOIN order_ids o ON o.id = f.order_id
    LEFT JOIN couriers c ON c.id = f.courier_id)
SELECT f.id, f.order_id, f.courier_id, coalesce(t.kept, o.timestamp_id) AS timestamp_id,
       total_sum, rate, tip_sum, count(*) OVER (PARTITION BY f.order_id) - 1 AS facts_removed
FROM moved f LEFT JOIN dm_orders o ON o.id = f.order_id LEFT JOIN times t ON t.id = o.timestamp_id
QUALIFY f.id = min(f.id) OVER (PARTITION BY f.order_id)
"""
UPSERTED_LEDGER = f"WITH {linked()}, {priced()}, {_MERGED_CTE} SELECT * FROM merged"
REBUILT_LEDGER = f"""WITH {latest_rows_cte()}, {ORDERS_CTES},
couriers AS (SELECT _id AS id, min(name) AS courier_name FROM stg_couriers GROUP BY _id),
months AS (
    SELECT courier_id, year(order_ts)::INTEGER AS settlement_year,
           month(order_ts)::INTEGER AS settlement_month, count(*) AS n, sum(total_sum) AS goods,
           sum(tip_sum) AS tips, {MEAN_RATE} AS rate_avg, {tier_expr()} AS tier
    FROM staged_orders WHERE year(order_ts) BETWEEN 2022 AND 2499 AND {STORABLE_FACT}
    GROUP BY ALL),
{priced("couriers")}
SELECT courier_id AS object_id, * EXCLUDE (courier_id) FROM priced"""

_RESOLVED_ORDERS = f"""SELECT
        (SELECT min(id) FROM next_dm_courier c WHERE c.object_id = o.object_id) AS courier_id,
        (SELECT min(id) FROM next_dm_timestamps t WHERE t.ts = o.ts) AS timestamp_id, order_id
    FROM ({_new_orders_sql("next_stg_couriers")}) o"""
_DAILY_NEW_COURIERS = _new_dimension_rows_sql(
    "next_stg_couriers", "dm_courier", "object_id", "courier_name"
)
_DAILY_NEW_RESTAURANTS = _new_dimension_rows_sql(
    "next_stg_restaurants", "dm_restaurants", "restaurant_id", "name"
)
# The state of each warehouse table after the daily run, as a CTE named ``next_<table>``.
_DAILY_RUN_CTES = f"""{DECODED_CTES},
next_stg_restaurants AS ({_snapshot_sql("restaurants")}),
next_stg_couriers AS ({_snapshot_sql("couriers")}),
next_stg_deliveries AS (SELECT * FROM stg_deliveries UNION ALL {_INCREMENT}),
{latest_rows_cte("next_stg_deliveries")}, {ORDERS_CTES},
next_dm_courier AS ({_append_rows_sql("dm_courier", _DAILY_NEW_COURIERS)}),
next_dm_restaurants AS ({_append_rows_sql("dm_restaurants", _DAILY_NEW_RESTAURANTS)}),
next_dm_timestamps AS ({_append_rows_sql("dm_timestamps", _new_timestamps_sql("next_stg_deliveries"))}),
next_dm_delivery AS (SELECT * FROM dm_delivery UNION ALL BY NAME {_NEW_DELIVERIES}),
next_dm_orders AS ({_append_rows_sql("dm_orders", _RESOLVED_ORDERS)}),
next_fct_sales AS ({_append_rows_sql("fct_sales", _new_facts_sql("next_dm_orders"))}),
{linked("next_")},
{priced("next_dm_courier")}, {_MERGED_CTE},
next_dm_courier_ledger AS (SELECT * FROM merged)"""

LEDGER_AFTER_DAILY_RUN = f"""WITH {_DAILY_RUN_CTES}
SELECT object_id, l.courier_name, settlement_year, settlement_month, {MEASURES}
FROM next_dm_courier_ledger l LEFT JOIN next_dm_courier c ON c.id = l.courier_id"""
GROWTH_IN_DAILY_RUN = f"WITH {_DAILY_RUN_CTES} " + " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, (SELECT count(*) FROM {table.name}) AS rows_before,
        count(*) AS rows_after, count(DISTINCT ({", ".join(table.key)})) AS keys_after
        FROM next_{table.name}"""
    for table in WAREHOUSE_TABLES
)
TABLE_INVENTORY = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{table.layer}' AS layer,
        (SELECT string_agg(column_name, ',') FROM (DESCRIBE {table.name})) AS column_names,
        count(*) AS row_count, {"max(id)" if "id" in table.columns else "NULL::BIGINT"} AS max_id
        FROM {table.name}""" for table in WAREHOUSE_TABLES
)
