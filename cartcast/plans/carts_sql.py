"""Reference SQL for the window and cart queries."""

from cartcast.plans.shared_sql import (
    COUNTS,
    IS_OPEN,
    affinities,
    cart_candidates,
    prediction,
    window_rows,
    window_starts,
)

PREDICT_PURCHASES = f"FROM {prediction()}"

CART_CANDIDATES = f"FROM {cart_candidates()}"

FILTER_EVENT_WINDOW = """
FROM behavior_log
WHERE behavior IN (3, 4) AND event_time BETWEEN TIMESTAMP '2014-12-09' AND TIMESTAMP '2014-12-19'
"""

OPEN_CARTS = f"""
SELECT user_id, item_id, count(*) FILTER (behavior = 3) AS cart_rows,
       max(event_time) FILTER (behavior = 3) AS last_cart_time
FROM ({FILTER_EVENT_WINDOW}) GROUP BY user_id, item_id HAVING {IS_OPEN}
"""

RANK_OPEN_CARTS = f"""
SELECT *, row_number() OVER (
    PARTITION BY user_id ORDER BY round(affinity, 6) DESC, item_id)::INT AS rank
FROM {prediction()} JOIN {affinities("item")} USING (user_id, item_id)
QUALIFY rank <= 5
"""

WINDOW_STARTS = f"FROM {window_starts()}"

ASSIGN_WINDOWS = f"""
SELECT user_id, item_id, behavior, event_time, window_start FROM {window_rows()}
WHERE behavior IN (3, 4)
"""

WINDOW_ACTIVITY = f"""
SELECT window_start, count(*) FILTER (behavior = 3) AS cart_rows,
       count(*) FILTER (behavior = 4) AS buy_rows,
       count(DISTINCT (user_id, item_id)) FILTER (user_id IS NOT NULL) AS pairs,
       count(DISTINCT user_id) AS users
FROM {window_starts()} LEFT JOIN ({ASSIGN_WINDOWS}) USING (window_start) GROUP BY window_start
"""

PAIR_WINDOW_COUNTS = f"""
SELECT window_start, user_id, item_id, {COUNTS} FROM {window_rows()} GROUP BY ALL
"""
