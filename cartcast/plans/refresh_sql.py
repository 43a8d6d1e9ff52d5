"""Reference SQL for the incrementally refreshed tables, expressed as a full recompute."""

from cartcast.plans.feature_groups_sql import (
    CONVERSION,
    FLAGS,
    INTENSITIES,
    REPEAT_BUY,
    recency,
)
from cartcast.plans.shared_sql import AFFINITY, COUNTS, LOG_AND_DELIVERIES, prediction

MERGE_BEHAVIOR_DELTA = f"""
SELECT user_id, item_id, behavior, event_time, event_time::DATE AS event_date,
       CASE WHEN count(delivery_no) = count(*) THEN min(delivery_no) END AS first_delivery
FROM {LOG_AND_DELIVERIES} GROUP BY user_id, item_id, behavior, event_time
"""

REFRESH_AFFINITY = f"""
SELECT user_id, item_id, {AFFINITY} AS affinity, max(delivery_no) AS last_delivery
FROM {LOG_AND_DELIVERIES} GROUP BY user_id, item_id
"""

REFRESH_USER_FEATURES = f"""
SELECT user_id, {COUNTS}, {CONVERSION}, {INTENSITIES}, {FLAGS}, {REPEAT_BUY},
       {recency("2014-12-19")}
FROM ({MERGE_BEHAVIOR_DELTA}) GROUP BY user_id
"""

REFRESH_PURCHASE_PREDICTION = f"""
SELECT user_id, item_id,
       CASE WHEN was.user_id IS NULL THEN 'added'
            WHEN now.user_id IS NULL THEN 'removed' ELSE 'kept' END AS change
FROM {prediction()} was
FULL JOIN {prediction(LOG_AND_DELIVERIES, "2014-12-20")} now USING (user_id, item_id)
"""
