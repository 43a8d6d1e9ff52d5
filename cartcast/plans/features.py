"""Queries that build complete feature tables."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs import features as jobs
from cartcast.operators import examples, features
from cartcast.sources.results import write_result
from cartcast.sources.shop import Shop
from cartcast.workspace import create_scratch_folder


def extract_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pair, user and item feature tables in one run and return a summary of each."""
    return jobs.extract_feature_tables(
        Shop(spark, data_dir).log, create_scratch_folder(spark, "features")
    )


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user-item feature table."""
    return _publish_table(
        features.pair_features(Shop(spark, data_dir).log), "pair_features"
    )


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user feature table."""
    return _publish_table(
        features.user_features(Shop(spark, data_dir).log), "user_features"
    )


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the item feature table."""
    return _publish_table(
        features.item_features(Shop(spark, data_dir).log), "item_features"
    )


def pair_features_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active-day and purchase recency features per pair; undefined values are null."""
    return features.pair_features_by_day(Shop(spark, data_dir).log)


def category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item features at category grain."""
    return features.category_features(Shop(spark, data_dir).log)


def user_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pair features at user-category grain."""
    return features.user_category_features(Shop(spark, data_dir).log)


def holdout_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build core features from before the holdout day, labelled with holdout purchases."""
    shop = Shop(spark, data_dir)
    return examples.holdout_feature_table(shop.log, shop.catalog)


def wide_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per user-item pair with all features, both affinities and both model scores."""
    shop = Shop(spark, data_dir)
    return examples.wide_feature_table(shop.log, shop.category_model, shop.item_model)


def _publish_table(df: DataFrame, table_name: str) -> DataFrame:
    return write_result(
        df, f"{create_scratch_folder(df.sparkSession, 'features')}/{table_name}"
    )
