"""Reference DuckDB SQL for the marts, used to compute expected results in tests."""

from wagewheel.plans.sql import (
    MEAN_RATE,
    TIER_MINIMUM,
    ORDERS_CTES,
    PAY,
    TIER_SHARE,
    latest_rows_cte,
    linked,
    priced,
    tier_expr,
)

PAY_EXPLAINED = f"""WITH {linked()}
SELECT courier_id, settlement_year, settlement_month, n::BIGINT AS orders_count,
       goods::DECIMAL(24,2) AS orders_total_sum, rate_avg, tier,
       CAST({TIER_SHARE} * goods AS DECIMAL(24,2)) AS share_pay,
       {TIER_SHARE} * goods < {TIER_MINIMUM} AS minimum_applied,
       CAST({PAY} AS DECIMAL(24,2)) AS courier_order_sum,
       CAST(courier_order_sum - share_pay AS DECIMAL(24,2)) AS top_up
FROM months"""

DISTANCE_TO_OTHER_TIERS = f"""WITH {linked()}
SELECT courier_id, settlement_year, settlement_month, ratings AS rated_count, tier,
       CAST(([40, 45, 49][tier] * ratings + 9) // 10 - stars AS BIGINT) AS stars_to_next_tier,
       CAST(stars - ([NULL, 40, 45, 49][tier] * ratings + 9) // 10 AS BIGINT) AS stars_to_spare,
       CAST({PAY} AS DECIMAL(24,2)) AS courier_order_sum,
       CAST({PAY.replace("tier", "tier + 1")} AS DECIMAL(24,2)) AS pay_at_next_tier,
       CAST({PAY.replace("tier", "tier - 1")} AS DECIMAL(24,2)) AS pay_at_lower_tier
FROM months WHERE ratings > 0"""

PER_ORDER_LEDGER = f"""WITH {linked()},
earnings AS (
    SELECT months.*, sum(greatest({TIER_SHARE} * total_sum, {TIER_MINIMUM})) AS earned
    FROM months JOIN dated USING (courier_id, settlement_year, settlement_month) GROUP BY ALL),
{priced(months="earnings", pay="earned")}
SELECT * FROM priced"""

PAY_UNDER_EACH_TARIFF = f"""WITH {linked()},
bands AS (
    SELECT * FROM payout_tiers
    WHERE tariff IS NOT NULL AND pay_share IS NOT NULL AND min_pay IS NOT NULL),
chosen AS (
    SELECT *, (SELECT min(tier_id) FROM bands b WHERE b.tariff = m.tariff
               AND (rate_from IS NULL OR rate_from * ratings <= stars::BIGINT)
               AND (rate_to IS NULL OR stars::BIGINT < rate_to * ratings)) AS tier_id
    FROM (SELECT *, unnest((SELECT list(DISTINCT tariff) FROM bands)) AS tariff FROM months) m)
SELECT c.tariff, courier_id, settlement_year, settlement_month, tier_id,
       max(greatest(min_pay, pay_share * goods))::DECIMAL(24,2) AS monthly_minimum_pay,
       sum(greatest(min_pay, pay_share * total_sum::DECIMAL(24,2)))::DECIMAL(24,2)
           AS per_order_minimum_pay
FROM chosen c JOIN dated USING (courier_id, settlement_year, settlement_month)
LEFT JOIN bands USING (tier_id) GROUP BY ALL"""

DAILY_ACCRUALS = f"""WITH {linked()},
running AS (
    SELECT DISTINCT courier_id, order_date, sum(total_sum) OVER w AS goods,
           sum(tip_sum) OVER w AS tips, {tier_expr("sum(rate) OVER w", "count(rate) OVER w")} AS tier
    FROM linked WHERE order_date IS NOT NULL
    WINDOW w AS (PARTITION BY courier_id, date_trunc('month', order_date) ORDER BY order_date)),
rewards AS (
    SELECT courier_id, order_date, goods::DECIMAL(24,2) AS total_to_date, tier,
           CAST({PAY} + tips * 0.95 AS DECIMAL(24,2)) AS reward_to_date
    FROM running)
SELECT *, CAST(reward_to_date - lag(reward_to_date, 1, 0) OVER (
    PARTITION BY courier_id, date_trunc('month', order_date) ORDER BY order_date)
    AS DECIMAL(24,2)) AS day_accrual
FROM rewards"""

TIER_MOVES = f"""WITH {linked()},
tiers AS (
    SELECT courier_id, settlement_year * 12 + settlement_month - 1 AS period, tier
    FROM months WHERE settlement_month BETWEEN 1 AND 12),
moves AS (
    SELECT coalesce(b.period, a.period + 1) AS period, coalesce(a.tier, 0) AS from_tier,
           coalesce(b.tier, 0) AS to_tier
    FROM tiers a FULL JOIN tiers b ON a.courier_id = b.courier_id AND a.period + 1 = b.period)
SELECT period // 12 AS settlement_year, period % 12 + 1 AS settlement_month, from_tier, to_tier,
       count(*) AS courier_count
FROM moves WHERE period IN (SELECT period FROM tiers) GROUP BY ALL"""

_TOTALS = """count(DISTINCT courier_id) AS courier_count, sum(orders_count)::BIGINT AS orders_count,
    sum(COLUMNS('_sum$|_fee$'))::DECIMAL(24,2),
    sum(courier_order_sum + courier_tips_sum - courier_reward_sum)::DECIMAL(24,2) AS tip_commission
    FROM dm_courier_ledger"""
LEDGER_TOTALS = f"""
SELECT 'month' AS level, settlement_year, settlement_month, {_TOTALS} GROUP BY 2, 3
UNION ALL SELECT 'year', settlement_year, 0, {_TOTALS} GROUP BY 2
UNION ALL SELECT 'all', 0, 0, {_TOTALS} HAVING count(*) > 0"""

LARGEST_TRANSFERS = """
SELECT settlement_year, settlement_month,
       CAST(row_number() OVER (w ORDER BY courier_reward_sum DESC, courier_id) AS INTEGER) AS place,
       courier_id, courier_name, courier_reward_sum,
       courier_reward_sum::DOUBLE / nullif(sum(courier_reward_sum) OVER w, 0)::DOUBLE
           AS payout_share
FROM dm_courier_ledger WINDOW w AS (PARTITION BY settlement_year, settlement_month)
QUALIFY place <= 10
"""

PAY_STATEMENTS = """
SELECT courier_id, settlement_year, settlement_month, courier_name, orders_count,
       courier_order_sum, courier_tips_sum, courier_reward_sum,
       (SELECT max(courier_reward_sum) FROM dm_courier_ledger p WHERE p.courier_id = l.courier_id
        AND p.settlement_month BETWEEN 1 AND 12 AND l.settlement_month BETWEEN 1 AND 12
        AND (l.settlement_year - p.settlement_year) * 12 + l.settlement_month - p.settlement_month
            = 1) AS previous_reward_sum,
       (SELECT sum(courier_reward_sum) FROM dm_courier_ledger p WHERE p.courier_id = l.courier_id
        AND p.settlement_year = l.settlement_year
        AND p.settlement_month <= l.settlement_month)::DECIMAL(24,2) AS reward_year_to_date
FROM dm_courier_ledger l
"""

WIDE_FACTS = f"""WITH {linked()}
SELECT fact_id, order_id, courier_id, object_id, courier_name, ts AS order_ts,
       settlement_year AS year, settlement_month AS month, day, count, total_sum, rate, tip_sum
FROM linked LEFT JOIN dm_courier c ON c.id = courier_id"""

DAILY_SALES = f"""WITH {linked()},
days AS (
    SELECT order_date, sum(count)::BIGINT AS orders_count,
           count(DISTINCT courier_id) AS courier_count,
           sum(total_sum)::DECIMAL(24,2) AS orders_total_sum,
           CAST(sum(total_sum) * 0.25 AS DECIMAL(24,2)) AS order_processing_fee,
           sum(tip_sum)::DECIMAL(24,2) AS tips_sum, {MEAN_RATE} AS rate_avg
    FROM linked WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT days.*, sum(total_sum)::DECIMAL(24,2) AS week_total_sum,
       count(DISTINCT courier_id) AS week_courier_count
FROM days JOIN linked ON linked.order_date BETWEEN days.order_date - 6 AND days.order_date
GROUP BY ALL"""

TWO_STEP_AND_PLAIN_RATINGS = f"""WITH {latest_rows_cte()}, {ORDERS_CTES}
SELECT courier_id, year(order_ts)::INTEGER AS settlement_year,
       month(order_ts)::INTEGER AS settlement_month, count(*) AS rated_orders,
       avg(rate) AS two_step_avg, sum(stars) / sum(ratings) AS plain_avg,
       {tier_expr()} AS two_step_tier, {tier_expr("sum(stars)", "sum(ratings)")} AS plain_tier,
       two_step_tier != plain_tier AS tier_differs
FROM staged_orders JOIN (
    SELECT order_id, sum(rate) AS stars, count(rate) AS ratings FROM latest GROUP BY ALL)
    USING (order_id)
WHERE ratings > 0 GROUP BY 1, 2, 3"""

SHARED_ORDERS = f"""WITH {latest_rows_cte()}, {ORDERS_CTES}
SELECT order_id, d.courier_id, o.courier_id AS credited_courier_id, count(*) AS delivery_count,
       sum(d.sum)::DECIMAL(24,2) AS delivered_sum, sum(d.tip_sum)::DECIMAL(24,2) AS earned_tips,
       CAST(if(d.courier_id = o.courier_id, max(o.tip_sum), 0) - sum(d.tip_sum) AS DECIMAL(24,2))
           AS tips_difference
FROM latest d JOIN staged_orders o USING (order_id) GROUP BY 1, 2, 3
QUALIFY count(*) OVER (PARTITION BY order_id) > 1"""

_TIMED_CTE = """timed AS (
    SELECT *, CASE WHEN delivery_ts > order_ts AND delivery_ts <= order_ts + INTERVAL 4 HOUR
                   THEN (epoch_us(delivery_ts) - epoch_us(order_ts)) / 1e6 END AS seconds
    FROM latest)"""

DELIVERY_TIMES = f"""WITH {latest_rows_cte()}, {_TIMED_CTE}
SELECT courier_id, date_trunc('month', order_ts)::DATE AS order_month, count(*) AS delivery_count,
       avg(rate) AS mean_rate, count(seconds) AS timed_count, avg(seconds) AS mean_seconds,
       quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.9) AS p90_seconds
FROM timed GROUP BY ALL"""

PEAK_LOADS = f"""WITH {latest_rows_cte()}, {_TIMED_CTE},
kept AS (SELECT * FROM timed WHERE seconds IS NOT NULL),
events AS (
    SELECT courier_id, order_ts AS ts, 1 AS change FROM kept
    UNION ALL SELECT courier_id, delivery_ts, -1 FROM kept),
levels AS (SELECT *, sum(change) OVER (PARTITION BY courier_id ORDER BY ts) AS level FROM events)
SELECT courier_id, count(*) // 2 AS delivery_count, max(level)::BIGINT AS peak_open,
       first(ts ORDER BY level DESC, ts) AS peak_ts
FROM levels GROUP BY courier_id"""

LINKED_COURIERS = """
WITH RECURSIVE stars AS (
    SELECT DISTINCT courier_id AS a, min(courier_id) OVER (PARTITION BY order_id) AS b
    FROM stg_deliveries),
links AS (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
reached(courier_id, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a <= min(b)
    UNION SELECT b, origin FROM reached JOIN links ON a = courier_id WHERE b > origin),
labels AS (SELECT courier_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT courier_id, group_id, group_size, group_orders FROM labels JOIN (
    SELECT group_id, count(DISTINCT courier_id) AS group_size,
           count(DISTINCT order_id) AS group_orders
    FROM stg_deliveries JOIN labels USING (courier_id) GROUP BY ALL) USING (group_id)
"""

FREQUENT_ADDRESSES = """
SELECT address, count(*) AS row_estimate, (SELECT count(*) FROM dm_delivery) AS total_rows
FROM dm_delivery GROUP BY address HAVING row_estimate * 1000 >= total_rows
"""
