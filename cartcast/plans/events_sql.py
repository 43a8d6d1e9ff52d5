"""Reference SQL for the queries that profile the event log."""

from cartcast.plans.shared_sql import (
    COUNTS,
    DECAY_RATE,
    EVENTS,
    IN_CATALOG,
    SQUARED_WEIGHT,
)

DEDUPE_EVENTS = f"FROM {EVENTS}"

DISTINCT_PAIRS = "SELECT DISTINCT user_id, item_id FROM behavior_log"

LAST_ACTION = """
SELECT user_id, item_id, behavior, event_time FROM behavior_log
QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY event_time DESC, behavior DESC) = 1
"""

EVENT_BOUNDARIES = """
SELECT user_id, item_id, min(event_time) AS first_time, max(event_time) AS last_time,
       min(event_time) FILTER (behavior = 4) AS first_buy_time,
       (first_time::DATE - DATE '2014-11-18')::INT AS first_day,
       (last_time::DATE - DATE '2014-11-18')::INT AS last_day,
       (first_buy_time::DATE - DATE '2014-11-18')::INT AS first_buy_day
FROM behavior_log GROUP BY user_id, item_id
"""

BEHAVIOR_AUDIENCES = """
SELECT *, count(*) OVER (PARTITION BY side, behavior) AS audience_size
FROM (SELECT 'user' AS side, behavior, user_id AS member_id FROM behavior_log
      UNION SELECT 'item', behavior, item_id FROM behavior_log)
"""

DAILY_ACTIVITY = f"""
SELECT event_time::DATE AS event_date, (event_time::DATE - DATE '2014-11-18')::INT AS day_offset,
       {DECAY_RATE} AS decay_rate, {COUNTS}, count(DISTINCT user_id) AS users,
       count(DISTINCT item_id) AS items, sum({SQUARED_WEIGHT}) AS squared_weight
FROM behavior_log GROUP BY ALL
"""

CATALOG_COVERAGE = f"""
SELECT category_id, count(logged) AS logged_items, count(listed) AS catalog_items,
       count(*) FILTER (logged AND listed) AS shared_items,
       count(*) FILTER (listed IS NULL AND {IN_CATALOG}) AS misfiled_items
FROM (SELECT DISTINCT item_id, category_id, true AS logged FROM behavior_log)
FULL JOIN (SELECT DISTINCT item_id, category_id, true AS listed FROM item_catalog)
USING (item_id, category_id)
GROUP BY category_id
"""

CONVERSION_FUNNEL = """
WITH views AS (
    SELECT *, min(event_time) FILTER (behavior = 1)
              OVER (PARTITION BY category_id, user_id, item_id) AS first_view
    FROM behavior_log),
carts AS (
    SELECT *, min(event_time) FILTER (behavior = 3 AND event_time >= first_view)
              OVER (PARTITION BY category_id, user_id, item_id) AS first_cart
    FROM views),
journeys AS (
    SELECT category_id, user_id, item_id, first_view, first_cart,
           bool_or(behavior = 4 AND event_time >= first_cart) AS converted
    FROM carts GROUP BY ALL)
SELECT category_id, count(*) AS pairs, count(first_view) AS viewed, count(first_cart) AS carted,
       count(*) FILTER (converted) AS bought
FROM journeys GROUP BY category_id
"""

CART_TO_PURCHASE_DELAY = f"""
SELECT buy.user_id, buy.item_id, buy.event_time AS buy_time, max(cart.event_time) AS cart_time,
       date_diff('hour', max(cart.event_time), buy.event_time) AS delay_hours
FROM (FROM {EVENTS} WHERE behavior = 4) buy
LEFT JOIN (FROM {EVENTS} WHERE behavior = 3) cart
  ON cart.user_id = buy.user_id AND cart.item_id = buy.item_id AND cart.event_time <= buy.event_time
GROUP BY buy.user_id, buy.item_id, buy.event_time
"""
