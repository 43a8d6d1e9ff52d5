"""Queries that recommend items and categories with the stored models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.jobs import exports
from cartcast.jobs import recommendation as jobs
from cartcast.operators import carts, neighbors, recommend
from cartcast.operators.candidates import concat_results
from cartcast.operators.retrieval import best_products
from cartcast.sources.results import read_result_lines
from cartcast.sources.shop import Shop
from cartcast.workspace import create_scratch_folder


def recommend_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish catalog items in each user's top categories that exceed a mean-based threshold."""
    shop = Shop(spark, data_dir)
    output_dir = create_scratch_folder(spark, "recommendations")
    return jobs.recommend_items(
        shop.log, shop.catalog, shop.category_model, shop.item_model, output_dir
    ).drop("mean_score")


def recommend_items_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the same recommendations as `recommend_items` in 50 batches of users."""
    shop = Shop(spark, data_dir)
    output_dir = create_scratch_folder(spark, "recommendations")
    return jobs.recommend_items_batched(
        shop.log, shop.catalog, shop.category_model, shop.item_model, output_dir
    )


def recommend_unbought_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 recommendations among the items they haven't purchased."""
    shop = Shop(spark, data_dir)
    models = (shop.category_model, shop.item_model)
    return recommend.recommend_unbought_items(shop.log, shop.catalog, *models)


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine cart-rule predictions with model recommendations, flagging each pair's source."""
    shop = Shop(spark, data_dir)
    models = (shop.category_model, shop.item_model)
    recommendations = recommend.recommend_items(shop.log, shop.catalog, *models)
    return recommend.blend(
        carts.predict_purchases(shop.log, shop.catalog), recommendations
    )


def recommend_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish up to 100 catalog categories per user that exceed a mean-based score threshold."""
    shop = Shop(spark, data_dir)
    output_dir = create_scratch_folder(spark, "recommendations")
    return jobs.recommend_categories(
        shop.log, shop.catalog, shop.category_model, output_dir
    )


def recommend_unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 catalog categories that each user has never interacted with."""
    shop = Shop(spark, data_dir)
    return recommend.recommend_unseen_categories(
        shop.log, shop.catalog, shop.category_model
    )


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For users missing from the item model, recommend bestsellers in their observed categories."""
    shop = Shop(spark, data_dir)
    return recommend.cold_start_recommendations(
        shop.log, shop.catalog, shop.item_model.users
    )


def top_catalog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 items across the full catalog for each user in the item model."""
    shop = Shop(spark, data_dir)
    top_items = best_products(shop.item_model.for_products(shop.catalog), 10)
    return top_items.select("user_id", "rank", "item_id", "score")


def export_text_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the recommendations, their batches and the cart lists as text; return all lines."""
    shop = Shop(spark, data_dir)
    output_dir = create_scratch_folder(spark, "text-results")
    exports.recommend_and_export(
        shop.log, shop.catalog, shop.category_model, shop.item_model, output_dir
    )

    def read_export(subdir: str, output_name: Column, batch: Column) -> DataFrame:
        lines = read_result_lines(spark, f"{output_dir}/{subdir}")
        return lines.select(
            output_name.alias("output"), batch.cast("int").alias("batch"), "line"
        )

    return concat_results(
        read_export("recommendations", F.lit("recommendations"), F.lit(None)),
        read_export("batches", F.lit("batches"), F.col("part")),
        read_export("windows", F.col("part"), F.lit(None)),
    )


def recommend_also_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each buyer, recommend 10 catalog items that buyers of the same items also bought."""
    shop = Shop(spark, data_dir)
    return neighbors.recommend_also_bought(shop.log, shop.catalog)


def similar_catalog_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most similar catalog items for each model item, including non-catalog ones."""
    shop = Shop(spark, data_dir)
    return neighbors.similar_catalog_items(shop.item_model, shop.catalog)
