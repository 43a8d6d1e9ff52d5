"""Reference SQL for the expected output of the streaming jobs, expressed as batch queries."""

from cartcast.plans.feature_groups_sql import BUY_RATE, BUYERS
from cartcast.plans.ingestion_sql import READ_BEHAVIOR_LOG
from cartcast.plans.shared_sql import (
    AFFINITY,
    COUNTS,
    EVENTS,
    IN_CATALOG,
    scores,
    user_means,
)

STREAM_BEHAVIOR_FILES = (
    f"SELECT *, event_time::DATE AS event_date FROM ({READ_BEHAVIOR_LOG})"
)

STREAM_DEDUPE_EVENTS = f"""
SELECT user_id, item_id, behavior, event_time FROM behavior_delta EXCEPT FROM {EVENTS}
"""

STREAM_LATE_ROWS = """
WITH cutoffs AS (
    SELECT delivery_no,
           (SELECT max(event_time) FROM behavior_delta earlier
            WHERE earlier.delivery_no < this.delivery_no) - INTERVAL 24 HOURS AS cutoff
    FROM (SELECT DISTINCT delivery_no FROM behavior_delta) this)
SELECT delivery_no, cutoff, count(*) FILTER (cutoff IS NULL OR event_time >= cutoff) AS on_time,
       count(*) FILTER (event_time < cutoff) AS late
FROM behavior_delta JOIN cutoffs USING (delivery_no) GROUP BY delivery_no, cutoff
"""

STREAM_CATEGORY_AFFINITY = f"""
SELECT user_id, category_id, count(*) AS n_rows, {AFFINITY} AS affinity
FROM behavior_log GROUP BY user_id, category_id
"""

STREAM_WEEKLY_CATEGORY_COUNTS = f"""
SELECT event_time::DATE - age::INT AS window_start, category_id, {COUNTS}
FROM (SELECT *, unnest(range(7)) AS age FROM behavior_log) GROUP BY ALL
"""

STREAM_ITEM_FEATURES = (
    f"SELECT item_id, {COUNTS}, {BUY_RATE}, {BUYERS} FROM {EVENTS} GROUP BY ALL"
)

STREAM_OPEN_CARTS = f"""
SELECT user_id, item_id, max(event_time) FILTER (behavior = 3) AS last_cart_time,
       max(event_time) FILTER (behavior = 4) AS last_buy_time
FROM behavior_log WHERE {IN_CATALOG} GROUP BY user_id, item_id
HAVING last_cart_time > coalesce(last_buy_time, '-infinity')
"""

STREAM_CART_OUTCOMES = f"""
WITH followed AS (
    SELECT cart.user_id, cart.item_id, cart.event_time AS cart_time, min(buy.event_time) AS buy_time
    FROM (FROM {EVENTS} WHERE behavior = 3) cart LEFT JOIN (FROM {EVENTS} WHERE behavior = 4) buy
      ON buy.user_id = cart.user_id AND buy.item_id = cart.item_id
     AND buy.event_time BETWEEN cart.event_time AND cart.event_time + INTERVAL 24 HOURS
    GROUP BY ALL)
SELECT *, CASE
    WHEN buy_time IS NOT NULL THEN 'converted'
    WHEN (SELECT max(event_time) FROM behavior_log) > cart_time + INTERVAL 24 HOURS THEN 'abandoned'
    ELSE 'pending' END AS outcome
FROM followed
"""

STREAM_SCORE_ACTIONS = f"""
SELECT user_id, item_id, behavior, event_time, score, score > 1.2e0 * mean_score AS above_mean
FROM {scores("behavior_delta", "item")} LEFT JOIN {user_means()} USING (user_id) WHERE {IN_CATALOG}
"""
