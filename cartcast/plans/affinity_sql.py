"""Reference SQL for the affinity queries."""

from cartcast.plans.shared_sql import (
    DECAY_RATE,
    SQUARED_WEIGHT,
    affinities,
    top_categories,
)

USER_ITEM_AFFINITY = f"FROM {affinities('item')}"

USER_CATEGORY_AFFINITY = f"FROM {affinities('category')}"

EVENT_WEIGHT = f"""
SELECT user_id, item_id, behavior, event_time, event_time::DATE AS event_date,
       (event_time::DATE - DATE '2014-11-18')::INT AS day_offset,
       {DECAY_RATE} AS decay_rate, {SQUARED_WEIGHT} AS squared_weight
FROM behavior_log
"""

_TOP_CATEGORY_ROWS = (
    f"(FROM behavior_log SEMI JOIN {top_categories()} USING (user_id, category_id))"
)
TOP_CATEGORY_ITEM_RATINGS = f"FROM {affinities('item', _TOP_CATEGORY_ROWS)}"
