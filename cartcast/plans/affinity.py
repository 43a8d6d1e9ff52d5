"""Queries for weights and affinities."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs.features import publish_affinity
from cartcast.operators import affinity, recommend
from cartcast.sources.shop import Shop
from cartcast.workspace import create_scratch_folder


def user_item_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's time-decayed affinity for every item they interacted with."""
    return publish_affinity(
        Shop(spark, data_dir).log, create_scratch_folder(spark, "affinity")
    )


def user_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user-category affinities, used as training ratings for the category model."""
    return affinity.user_category_affinity(Shop(spark, data_dir).log)


def event_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log row with its date, day offset, decay rate and affinity contribution."""
    return affinity.weighted_events(Shop(spark, data_dir).log)


def top_category_item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute affinities within each user's top 100 categories to reduce the item model's input."""
    shop = Shop(spark, data_dir)
    top_categories = recommend.top_categories(shop.log, shop.category_model)
    return affinity.affinity_within_categories(shop.log, top_categories)
