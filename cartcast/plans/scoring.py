"""Queries that apply the stored factor models to the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.operators import recommend, scoring
from cartcast.operators.candidates import concat_results
from cartcast.schema import USER, USER_CATEGORY
from cartcast.sources.shop import Shop

MAILING_LIST = "mailing"


def score_observed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the user-item pairs in the log with the item model."""
    shop = Shop(spark, data_dir)
    return scoring.score_observed(shop.log, shop.item_model)


def score_observed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the user-category pairs in the log with the category model."""
    shop = Shop(spark, data_dir)
    return scoring.score_observed(shop.log, shop.category_model)


def score_listed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute category scores for the users on the mailing list."""
    shop = Shop(spark, data_dir)
    recipients = shop.candidate_lists.filter(F.col("list_name") == MAILING_LIST)
    return scoring.score_users(shop.log, shop.category_model, recipients)


def score_all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every catalog category for each user in the log, regardless of prior interaction."""
    shop = Shop(spark, data_dir)
    return scoring.score_all_categories(shop.log, shop.catalog, shop.category_model)


def user_mean_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean score over observed items, the baseline for their threshold."""
    shop = Shop(spark, data_dir)
    mean_scores = scoring.mean_scores(shop.log, shop.item_model)
    return mean_scores.select(
        *USER, F.col("scored").alias("scored_items"), "mean_score"
    )


def rank_user_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's observed categories into a list, ordered by descending score."""
    return recommend.collect_category_lists(
        score_observed_categories(spark, data_dir)
    ).drop("scores")


def top_k_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 100 observed categories (the recommender's first stage)."""
    shop = Shop(spark, data_dir)
    return recommend.top_categories(shop.log, shop.category_model)


def expand_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate candidates from all catalog items in each user's top 100 categories."""
    top_categories = top_k_categories(spark, data_dir).select(*USER_CATEGORY)
    return recommend.expand_categories(top_categories, Shop(spark, data_dir).catalog)


def audit_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored model's coverage and prediction error on the log."""
    shop = Shop(spark, data_dir)
    models = (shop.item_model, shop.category_model)
    return concat_results(*(scoring.audit_model(shop.log, model) for model in models))
