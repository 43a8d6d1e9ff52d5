"""Queries for individual feature groups, which are cheaper to compute than full feature tables.

Pair features count every log row; user and item features count distinct events.
"""

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators import activity
from cartcast.operators.events import dedupe_events
from cartcast.schema import ITEM, PAIR, USER
from cartcast.sources.shop import Shop


def pair_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's views, favorites, carts and purchases."""
    return activity.behavior_counts(Shop(spark, data_dir).log, PAIR)


def pair_active_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's distinct active hours per behavior."""
    return activity.active_slots(Shop(spark, data_dir).log, PAIR)


def pair_behavior_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the behaviors that occur at least once for each pair."""
    return activity.behavior_flags(Shop(spark, data_dir).log, PAIR)


def pair_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's conversion rates: purchases and purchase hours per action."""
    return activity.conversion(Shop(spark, data_dir).log, PAIR)


def pair_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pairs where the user bought the item more than once."""
    return activity.repeat_purchase(Shop(spark, data_dir).log, PAIR)


def pair_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days since each pair's first action, last action and first purchase."""
    return activity.recency(Shop(spark, data_dir).log, PAIR)


def pair_cross_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of the user's total action count to the pair's count, per behavior."""
    return activity.cross_ratios(Shop(spark, data_dir).log, PAIR)


def events_after_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's events after its first purchase."""
    return activity.events_after_first_purchase(Shop(spark, data_dir).log)


def user_behavior_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's log rows per behavior, including duplicates: the cross ratio numerators."""
    return activity.behavior_counts(Shop(spark, data_dir).log, USER)


def user_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's distinct events per behavior."""
    return activity.behavior_counts(_load_distinct_events(spark, data_dir), USER)


def user_behavior_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the behaviors that occur at least once for each user."""
    return activity.behavior_flags(Shop(spark, data_dir).log, USER)


def user_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's average number of items per active hour, by behavior."""
    return activity.intensity(_load_distinct_events(spark, data_dir), USER)


def user_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's conversion rates: purchases and purchase hours per event."""
    return activity.conversion(_load_distinct_events(spark, data_dir), USER)


def user_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users with at least two distinct purchases across all items."""
    return activity.repeat_purchase(_load_distinct_events(spark, data_dir), USER)


def user_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days since each user's first action, last action and first purchase."""
    return activity.recency(Shop(spark, data_dir).log, USER)


def item_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each item's distinct events per behavior."""
    return activity.behavior_counts(_load_distinct_events(spark, data_dir), ITEM)


def item_behavior_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the behaviors that occur at least once for each item."""
    return activity.behavior_flags(Shop(spark, data_dir).log, ITEM)


def item_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's average number of users per active hour, by behavior."""
    return activity.intensity(_load_distinct_events(spark, data_dir), ITEM)


def item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's conversion rates: purchases and purchase hours per event."""
    return activity.conversion(_load_distinct_events(spark, data_dir), ITEM)


def item_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag items with at least two distinct purchases across all users."""
    return activity.repeat_purchase(_load_distinct_events(spark, data_dir), ITEM)


def item_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's distinct buyer count, or -1 if there are fewer than two."""
    return activity.distinct_buyers(Shop(spark, data_dir).log, "item_id")


def _load_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_events(Shop(spark, data_dir).log)
