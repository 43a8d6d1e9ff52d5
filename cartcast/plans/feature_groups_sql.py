"""Reference SQL for the feature groups: aggregate expressions, then the queries at each grain."""

from cartcast.plans.shared_sql import COUNTS, EVENTS, each_behavior, ratio

_ROW_COUNT = "count(*) FILTER (behavior = {code})"
_ACTIVE_HOUR_COUNT = "count(DISTINCT event_time) FILTER (behavior = {code})"
_BUYER_COUNT = "count(DISTINCT user_id) FILTER (behavior = 4)"


def recency(as_of: str) -> str:
    """Build the SQL expressions for the four recency features, relative to `as_of`."""
    return f"""
        (DATE '{as_of}' - min(event_time)::DATE)::INT AS days_since_first,
        (DATE '{as_of}' - max(event_time)::DATE)::INT AS days_since_last,
        coalesce(DATE '{as_of}' - (min(event_time) FILTER (behavior = 4))::DATE, 0)::INT
            AS days_since_first_buy,
        (max(event_time)::DATE - min(event_time)::DATE)::INT AS span_days"""


FLAGS = each_behavior("bool_or(behavior = {code}) AS has_{name}")
BUY_RATE = f"{ratio(_ROW_COUNT.format(code=4), 'count(*)')} AS buy_rate"
CONVERSION = f"{BUY_RATE}, {ratio(_ACTIVE_HOUR_COUNT.format(code=4), 'count(*)')} AS buy_slot_rate"
REPEAT_BUY = f"{_ROW_COUNT.format(code=4)} >= 2 AS repeat_buy"
RECENCY = recency("2014-12-18")
INTENSITIES = each_behavior(
    f"coalesce({ratio(_ROW_COUNT, _ACTIVE_HOUR_COUNT)}, -1) AS intensity_{{name}}"
)
CROSS_RATIOS = each_behavior(
    f"coalesce({ratio('max(total_{name})', _ROW_COUNT)}, -1) AS cross_{{name}}"
)
BUYERS = f"CASE WHEN {_BUYER_COUNT} >= 2 THEN {_BUYER_COUNT} ELSE -1 END AS buyers"
AFTER_FIRST_BUY = """
    coalesce(count(*) - min(place) FILTER (behavior = 4), 0) AS events_after_first_buy"""

USER_TOTALS = f"""(
    SELECT user_id, {each_behavior(_ROW_COUNT + " AS total_{name}")}
    FROM behavior_log GROUP BY user_id)"""
ORDERED_LOG = """(
    SELECT *, row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY event_time, behavior) AS place
    FROM behavior_log)"""


def _aggregate_by_pair(features: str, source: str = "behavior_log") -> str:
    return (
        f"SELECT user_id, item_id, {features} FROM {source} GROUP BY user_id, item_id"
    )


def _aggregate_by(key: str, features: str, source: str = EVENTS) -> str:
    return f"SELECT {key}, {features} FROM {source} GROUP BY {key}"


PAIR_BEHAVIOR_COUNTS = _aggregate_by_pair(COUNTS)
PAIR_ACTIVE_SLOTS = _aggregate_by_pair(
    each_behavior(_ACTIVE_HOUR_COUNT + " AS slots_{name}")
)
PAIR_BEHAVIOR_FLAGS = _aggregate_by_pair(FLAGS)
PAIR_CONVERSION = _aggregate_by_pair(CONVERSION)
PAIR_REPEAT_PURCHASE = _aggregate_by_pair(REPEAT_BUY)
PAIR_RECENCY = _aggregate_by_pair(RECENCY)
PAIR_CROSS_RATIOS = _aggregate_by_pair(
    CROSS_RATIOS, f"behavior_log JOIN {USER_TOTALS} USING (user_id)"
)
EVENTS_AFTER_FIRST_PURCHASE = _aggregate_by_pair(AFTER_FIRST_BUY, ORDERED_LOG)

USER_BEHAVIOR_TOTALS = _aggregate_by("user_id", COUNTS, "behavior_log")
USER_BEHAVIOR_COUNTS = _aggregate_by("user_id", COUNTS)
USER_BEHAVIOR_FLAGS = _aggregate_by("user_id", FLAGS)
USER_INTENSITY = _aggregate_by("user_id", INTENSITIES)
USER_CONVERSION = _aggregate_by("user_id", CONVERSION)
USER_REPEAT_PURCHASE = _aggregate_by("user_id", REPEAT_BUY)
USER_RECENCY = _aggregate_by("user_id", RECENCY)

ITEM_BEHAVIOR_COUNTS = _aggregate_by("item_id", COUNTS)
ITEM_BEHAVIOR_FLAGS = _aggregate_by("item_id", FLAGS)
ITEM_INTENSITY = _aggregate_by("item_id", INTENSITIES)
ITEM_CONVERSION = _aggregate_by("item_id", CONVERSION)
ITEM_REPEAT_PURCHASE = _aggregate_by("item_id", REPEAT_BUY)
ITEM_DISTINCT_BUYERS = _aggregate_by("item_id", BUYERS)
