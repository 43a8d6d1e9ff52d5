"""Queries that profile the event log."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs.features import export_audiences
from cartcast.operators import events, journeys, profiles
from cartcast.schema import PAIR
from cartcast.sources.shop import Shop
from cartcast.workspace import create_scratch_folder


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated events used to build the user and item features."""
    return events.dedupe_events(Shop(spark, data_dir).log)


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user-item pairs, which are the keys of every pair table."""
    return events.distinct_keys(Shop(spark, data_dir).log, PAIR)


def last_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest behavior and its timestamp for each user-item pair."""
    return events.last_action(Shop(spark, data_dir).log)


def event_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and day offset of each pair's first event, last event and first purchase."""
    return events.event_boundaries(Shop(spark, data_dir).log)


def behavior_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the distinct users and items of each behavior, with the size of each audience."""
    return export_audiences(
        Shop(spark, data_dir).log, create_scratch_folder(spark, "audiences")
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return behavior counts, distinct users and items, and affinity weight per date."""
    return profiles.daily_activity(Shop(spark, data_dir).log)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between logged items and catalog items per category."""
    shop = Shop(spark, data_dir)
    return profiles.catalog_coverage(shop.log, shop.catalog)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs that reach each funnel stage (view, cart, purchase) per category."""
    return journeys.conversion_funnel(Shop(spark, data_dir).log)


def cart_to_purchase_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from add-to-cart to each purchase, to help choose the window length."""
    return journeys.cart_to_purchase_delay(Shop(spark, data_dir).log)
