"""Queries for look-back windows and the cart rule."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.functions.behaviors import is_behavior
from cartcast.jobs import prediction
from cartcast.operators import carts, events, windows
from cartcast.schema import BUY, CART, EVENT
from cartcast.settings import RECENT_START, TARGET_DAY
from cartcast.sources.shop import Shop
from cartcast.workspace import create_scratch_folder


def predict_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish next-day purchase predictions: catalog items left in the cart in any window."""
    shop = Shop(spark, data_dir)
    return prediction.predict_purchases(
        shop.log, shop.catalog, create_scratch_folder(spark, "prediction")
    )


def cart_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each weekly window's open carts for catalog items, and read all windows back."""
    shop = Shop(spark, data_dir)
    output_dir = create_scratch_folder(spark, "candidates")
    return prediction.publish_cart_candidates(shop.log, shop.catalog, output_dir)


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs carted but not bought in the last ten days, including non-catalog items."""
    return carts.open_carts(Shop(spark, data_dir).log, RECENT_START)


def rank_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limit the predictions to each user's top five open carts by affinity."""
    shop = Shop(spark, data_dir)
    return carts.rank_open_carts(shop.log, shop.catalog)


def window_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start dates of the weekly look-back windows."""
    return windows.create_dates_df(
        spark, windows.window_starts(Shop(spark, data_dir).log)
    )


def filter_event_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carts and purchases of the last ten days: the cart rule's input for one window."""
    actions = Shop(spark, data_dir).log.filter(is_behavior(CART, BUY))
    return events.filter_within_window(actions, RECENT_START, TARGET_DAY)


def assign_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cart and purchase event to every weekly window that contains it."""
    log = Shop(spark, data_dir).log
    actions = log.filter(is_behavior(CART, BUY)).select(*EVENT)
    return windows.assign_windows(actions, windows.window_starts(log))


def window_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the carts, purchases, pairs and users in each weekly window."""
    log = Shop(spark, data_dir).log
    return windows.window_activity(log, windows.window_starts(log))


def pair_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return behavior counts per user-item pair and weekly window."""
    log = Shop(spark, data_dir).log
    return windows.pair_window_counts(log, windows.window_starts(log))
