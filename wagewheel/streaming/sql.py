"""DuckDB SQL reference queries used in tests to verify the final streaming output tables."""

from wagewheel.plans.sql import FIELDS
from wagewheel.sources.sql import DECODED_CTES

STAGED_RECORDS = f"""WITH {DECODED_CTES}
SELECT {FIELDS}, run_ts AS loaded_at FROM valid WHERE feed = 'deliveries'"""

DISTINCT_DELIVERY_VERSIONS = f"SELECT DISTINCT {FIELDS} FROM stg_deliveries"

FIRST_LISTED_COURIERS = f"""WITH {DECODED_CTES}
SELECT _id AS object_id, first(name ORDER BY run_ts, name) AS courier_name FROM valid
WHERE feed = 'couriers' AND _id NOT IN (SELECT object_id FROM dm_courier) GROUP BY _id"""

HOURLY_ACTIVITY = """
SELECT date_trunc('hour', delivery_ts) AS hour_start, count(*) AS row_count,
       count(DISTINCT delivery_id) AS delivery_count, count(DISTINCT courier_id) AS courier_count,
       count(*) FILTER (loaded_at > delivery_ts + INTERVAL 48 HOUR) AS late_count
FROM stg_deliveries GROUP BY ALL
"""

SHIFTS = """
WITH gaps AS (
    SELECT *, delivery_ts > lag(delivery_ts) OVER (PARTITION BY courier_id ORDER BY delivery_ts)
        + INTERVAL 2 HOUR AS after_break
    FROM stg_deliveries),
numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY courier_id ORDER BY delivery_ts)
        AS shift
    FROM gaps)
SELECT courier_id, min(delivery_ts) AS shift_start, max(delivery_ts) AS shift_end,
       count(DISTINCT delivery_id) AS delivery_count
FROM numbered GROUP BY courier_id, shift
"""
