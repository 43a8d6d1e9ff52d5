"""Queries that evaluate predictions against actual purchases."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs import prediction
from cartcast.operators import backtests, evaluation
from cartcast.sources.shop import Shop
from cartcast.workspace import create_scratch_folder


def holdout_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backtest ground truth: the pairs purchased on or after the holdout day."""
    return evaluation.holdout_purchases(Shop(spark, data_dir).log)


def candidate_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate pairs that were purchased on or after the holdout day."""
    shop = Shop(spark, data_dir)
    return evaluation.candidate_hits(shop.candidate_lists, shop.log)


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for each candidate list on the holdout."""
    shop = Shop(spark, data_dir)
    return evaluation.precision_recall(
        shop.candidate_lists, evaluation.holdout_purchases(shop.log)
    )


def backtest_cart_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cart rule's holdout precision and recall for every possible window start."""
    shop = Shop(spark, data_dir)
    return backtests.backtest_cart_rule(shop.log, shop.catalog)


def export_backtest_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cart rule backtest's ground truth and each window's predictions and hits."""
    shop = Shop(spark, data_dir)
    output_dir = create_scratch_folder(spark, "backtest")
    return prediction.export_backtest_sets(shop.log, shop.catalog, output_dir)


def backtest_holdout_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the cart rule as if the items purchased in the holdout were known in advance."""
    return backtests.backtest_holdout_items(Shop(spark, data_dir).log)


def rolling_cart_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the cart rule on every day of the log, with four look-back lengths."""
    shop = Shop(spark, data_dir)
    return backtests.rolling_cart_backtest(shop.log, shop.catalog)


def select_cart_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select five windows to maximize the holdout F1 of their merged candidates."""
    shop = Shop(spark, data_dir)
    return backtests.select_cart_windows(shop.log, shop.catalog)


def evaluate_purchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each window and the merged prediction once the target day's data has arrived."""
    shop = Shop(spark, data_dir)
    return backtests.evaluate_prediction(shop.log, shop.deliveries, shop.catalog)


def backtest_affinity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each user's top 1, 3, 5 and 10 catalog items by affinity against the holdout."""
    shop = Shop(spark, data_dir)
    return evaluation.backtest_affinity_ranking(shop.log, shop.catalog)


def sweep_recommender_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the two-stage recommender on the holdout over a grid of its two hyperparameters."""
    shop = Shop(spark, data_dir)
    return evaluation.sweep_recommender_settings(
        shop.log, shop.catalog, shop.category_model, shop.item_model
    )
