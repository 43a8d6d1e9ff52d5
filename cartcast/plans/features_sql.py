"""Reference SQL for the feature tables."""

from cartcast.plans.feature_groups_sql import (
    AFTER_FIRST_BUY,
    BUY_RATE,
    BUYERS,
    CONVERSION,
    CROSS_RATIOS,
    FLAGS,
    INTENSITIES,
    ORDERED_LOG,
    RECENCY,
    REPEAT_BUY,
    USER_TOTALS,
)
from cartcast.plans.shared_sql import (
    AFFINITY,
    COUNTS,
    EVENTS,
    HISTORY,
    HOLDOUT,
    IN_CATALOG,
    affinities,
    each_behavior,
    observed_scores,
    ratio,
)

PAIR_FEATURES = f"""
SELECT user_id, item_id, {COUNTS},
       {each_behavior("count(DISTINCT event_time) FILTER (behavior = {code}) AS slots_{name}")},
       {AFTER_FIRST_BUY}, {CONVERSION}, {FLAGS}, {REPEAT_BUY}, {CROSS_RATIOS}, {RECENCY}
FROM {ORDERED_LOG} JOIN {USER_TOTALS} USING (user_id) GROUP BY user_id, item_id
"""

USER_FEATURES = f"""
SELECT user_id, {COUNTS}, {CONVERSION}, {INTENSITIES}, {FLAGS}, {REPEAT_BUY}, {RECENCY}
FROM {EVENTS} GROUP BY user_id
"""

ITEM_FEATURES = f"""
SELECT item_id, {COUNTS}, {CONVERSION}, {INTENSITIES}, {FLAGS}, {REPEAT_BUY}, {BUYERS}
FROM {EVENTS} GROUP BY item_id
"""

EXTRACT_FEATURE_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, count(*) AS row_count,
           {each_behavior("coalesce(sum(n_{name}), 0)::BIGINT AS n_{name}")},
           count(*) FILTER (repeat_buy) AS repeat_buy_rows
    FROM ({query})"""
    for table_name, query in {
        "pair_features": PAIR_FEATURES,
        "pair_counts": PAIR_FEATURES,
        "user_features": USER_FEATURES,
        "item_features": ITEM_FEATURES,
    }.items()
)

_CROSS_OR_NULL = ratio("max(total_{name})", "count(*) FILTER (behavior = {code})")
PAIR_FEATURES_BY_DAY = f"""
SELECT user_id, item_id,
       {each_behavior("count(DISTINCT day) FILTER (behavior = {code}) AS days_{name}")},
       {ratio("days_buy", "count(*)")} AS buy_day_rate,
       {each_behavior(_CROSS_OR_NULL + " AS cross_{name}")},
       (DATE '2014-12-18' - max(day) FILTER (behavior = 4))::INT AS days_since_last_buy
FROM (SELECT *, event_time::DATE AS day FROM behavior_log) JOIN {USER_TOTALS} USING (user_id)
GROUP BY user_id, item_id
"""

CATEGORY_FEATURES = f"""
SELECT category_id, {COUNTS}, {CONVERSION}, {INTENSITIES}, count(DISTINCT item_id) AS items,
       {BUYERS}
FROM (SELECT DISTINCT * EXCLUDE (user_geohash) FROM behavior_log) GROUP BY category_id
"""

USER_CATEGORY_FEATURES = f"""
SELECT * EXCLUDE (span_days) FROM (
    SELECT user_id, category_id, {COUNTS}, count(DISTINCT item_id) AS items, {BUY_RATE},
           {CROSS_RATIOS}, {RECENCY}
    FROM behavior_log JOIN {USER_TOTALS} USING (user_id) GROUP BY user_id, category_id)
"""

HOLDOUT_FEATURE_TABLE = f"""
WITH known AS (SELECT DISTINCT user_id, item_id, behavior, event_time FROM {HISTORY}),
users AS (SELECT user_id, count(*) AS n, {BUY_RATE} FROM known GROUP BY user_id),
items AS (SELECT item_id, count(*) AS n, {BUY_RATE} FROM known GROUP BY item_id),
pairs AS (
    SELECT user_id, item_id, {COUNTS},
           (DATE '2014-12-18' - max(event_time)::DATE)::INT AS days_since_last
    FROM {HISTORY} WHERE {IN_CATALOG} GROUP BY user_id, item_id)
SELECT pairs.*, users.n AS user_events, users.buy_rate AS user_buy_rate, items.n AS item_events,
       items.buy_rate AS item_buy_rate, holdout.user_id IS NOT NULL AS bought
FROM pairs JOIN users USING (user_id) JOIN items USING (item_id)
LEFT JOIN {HOLDOUT} holdout USING (user_id, item_id)
"""

WIDE_FEATURE_TABLE = rf"""
WITH by_pair AS (
    SELECT user_id, item_id, max((event_time, category_id))[2] AS category_id,
           {AFFINITY} AS item_affinity
    FROM behavior_log GROUP BY user_id, item_id),
users AS (SELECT user_id, COLUMNS(* EXCLUDE (user_id)) AS 'user_\0' FROM ({USER_FEATURES})),
items AS (SELECT item_id, COLUMNS(* EXCLUDE (item_id)) AS 'item_\0' FROM ({ITEM_FEATURES}))
SELECT pairs.*, category_id, item_affinity,
       by_category.affinity AS category_affinity, category_scores.score AS category_score,
       users.* EXCLUDE (user_id), items.* EXCLUDE (item_id), item_scores.score AS item_score
FROM ({PAIR_FEATURES}) pairs
LEFT JOIN by_pair USING (user_id, item_id)
LEFT JOIN {affinities("category")} by_category USING (user_id, category_id)
LEFT JOIN {observed_scores("item")} item_scores USING (user_id, item_id)
LEFT JOIN {observed_scores("category")} category_scores USING (user_id, category_id)
LEFT JOIN users USING (user_id)
LEFT JOIN items USING (item_id)
"""
