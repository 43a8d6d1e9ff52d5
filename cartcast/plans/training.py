"""Queries that train, fine-tune or save models."""

import dataclasses
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.jobs import models, recommendation
from cartcast.jobs.prediction import estimate_purchase_probabilities
from cartcast.operators import least_squares, tuning
from cartcast.operators.affinity import user_category_affinity, user_item_affinity
from cartcast.operators.candidates import concat_results
from cartcast.operators.evaluation import mark_bought
from cartcast.operators.events import filter_on_days, purchases, append_deliveries
from cartcast.operators.retrieval import best_products
from cartcast.operators.training import TrainingSet, describe_model, train_model
from cartcast.schema import USER
from cartcast.session import run_concurrently
from cartcast.settings import DEFAULT_ALS, TARGET_DAY
from cartcast.sources.shop import Shop
from cartcast.workspace import create_scratch_folder


def train_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the user-category model, then return its reloaded factors."""
    return _train_and_store(
        user_category_affinity(Shop(spark, data_dir).log), "category_id"
    )


def train_item_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the user-item model, then return its reloaded factors."""
    return _train_and_store(user_item_affinity(Shop(spark, data_dir).log), "item_id")


def category_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a category model and publish each user's observed categories ranked by score."""
    output_dir = create_scratch_folder(spark, "preferences")
    return recommendation.learn_category_preferences(
        Shop(spark, data_dir).log, output_dir
    )


def train_and_recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save both models, then publish their two-stage recommendations."""
    shop = Shop(spark, data_dir)
    output_dir = create_scratch_folder(spark, "recommendations")
    training_sets = models.training_sets(shop.log)
    trained_models = models.train_models(shop.log, output_dir, prepared=training_sets)
    ratings = [training_set.ratings for training_set in training_sets]
    return recommendation.recommend_items(
        shop.log, shop.catalog, *trained_models, output_dir, ratings=ratings
    )


def implicit_category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 categories from implicit ALS, using affinity as confidence."""
    ratings = user_category_affinity(Shop(spark, data_dir).log)
    model = train_model(
        ratings, "category_id", dataclasses.replace(DEFAULT_ALS, implicit=True)
    )
    return best_products(model, 10).select(*USER, "rank", "category_id", "score")


def tune_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune rank and regularization, validating on pairs first seen in the last three days."""
    return tuning.tune_category_model(
        Shop(spark, data_dir).log, TARGET_DAY - timedelta(days=3)
    )


def fold_in_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in users missing from the stored category model; return one row per user and factor."""
    shop = Shop(spark, data_dir)
    user_factors = least_squares.fold_in_users(
        user_category_affinity(shop.log), shop.category_model
    )
    exploded = user_factors.select(
        *USER, F.posexplode("features").alias("position", "value"), "ratings"
    )
    return exploded.withColumn("position", F.col("position") + 1)


def refine_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fine-tune the stored category model on the log, save it, and score the ratings with it."""
    shop = Shop(spark, data_dir)
    output_dir = create_scratch_folder(spark, "models")
    return models.refine_category_model(shop.log, shop.category_model, output_dir)


def republish_factor_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both stored models, save them to a new location and return the reloaded factors."""
    shop = Shop(spark, data_dir)
    output_dir = create_scratch_folder(spark, "models")
    source_models = (shop.item_model, shop.category_model)
    published = run_concurrently(
        spark,
        *(partial(models.publish_model, model, output_dir) for model in source_models)
    )
    return concat_results(
        *(
            model.stacked().select(F.lit(model.product).alias("model"), "*")
            for model in published
        )
    )


def learn_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed catalog pair's target-day purchase probability and actual outcome."""
    shop = Shop(spark, data_dir)
    output_dir = create_scratch_folder(spark, "propensity")
    probabilities = estimate_purchase_probabilities(shop.log, shop.catalog, output_dir)
    actual_purchases = purchases(
        filter_on_days(append_deliveries(shop.log, shop.deliveries), [TARGET_DAY])
    )
    return mark_bought(probabilities, actual_purchases)


def _train_and_store(ratings: DataFrame, product_key: str) -> DataFrame:
    training_set = TrainingSet.of(ratings, product_key)
    model = models.publish_model(
        training_set.fit(), create_scratch_folder(ratings.sparkSession, "models")
    )
    return describe_model(model, training_set)
