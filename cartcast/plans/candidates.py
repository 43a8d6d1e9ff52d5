"""Queries on the candidate lists submitted by other teams."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs.prediction import export_candidates
from cartcast.operators import candidates, recommend, scoring
from cartcast.settings import RECENT_START, TARGET_DAY
from cartcast.sources.shop import Shop
from cartcast.workspace import create_scratch_folder


def union_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all lists into one deduplicated, sorted export with row numbers."""
    return export_candidates(
        Shop(spark, data_dir).candidate_lists, create_scratch_folder(spark, "export")
    )


def eligible_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list entries for catalog items that the user didn't buy in the last ten days."""
    shop = Shop(spark, data_dir)
    return candidates.eligible_candidates(
        shop.candidate_lists, shop.catalog, shop.log, RECENT_START, TARGET_DAY
    )


def restrict_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list entries whose item is in the catalog."""
    shop = Shop(spark, data_dir)
    entries = candidates.distinct_list_entries(shop.candidate_lists)
    return candidates.restrict_to_catalog(entries, shop.catalog)


def exclude_purchased(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list entries whose item the user has never bought."""
    shop = Shop(spark, data_dir)
    return candidates.exclude_purchased(
        candidates.distinct_list_entries(shop.candidate_lists), shop.log
    )


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the list entries with the item model, dropping cold-start users and items."""
    shop = Shop(spark, data_dir)
    return scoring.score_lists(shop.candidate_lists, shop.item_model)


def filter_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list entries whose score exceeds the recommender's threshold."""
    shop = Shop(spark, data_dir)
    scored = scoring.score_lists(shop.candidate_lists, shop.item_model)
    user_means = scoring.mean_scores(shop.log, shop.item_model)
    return recommend.attach_user_mean(scored, user_means).filter(
        recommend.exceeds_mean_threshold()
    )
