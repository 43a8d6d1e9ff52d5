"""Queries that ingest and validate raw text files."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs import ingestion, prediction
from cartcast.sources.lines import validate_files
from cartcast.sources.shop import Shop
from cartcast.workspace import create_scratch_folder


def read_behavior_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the behavior lines into a typed table, quarantining invalid lines."""
    lines = Shop(spark, data_dir).behavior_lines
    return ingestion.load_behavior_lines(lines, create_scratch_folder(spark, "load"))


def read_item_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog lines into a typed table, quarantining invalid lines."""
    lines = Shop(spark, data_dir).catalog_lines
    return ingestion.load_catalog_lines(lines, create_scratch_folder(spark, "load"))


def validate_behavior_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each behavior file's validation errors and whether a strict load would pass."""
    return validate_files(Shop(spark, data_dir).behavior_lines)


def merge_catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog and upsert the newer export into it, keyed by item."""
    shop = Shop(spark, data_dir)
    output_dir = create_scratch_folder(spark, "catalog")
    return ingestion.merge_catalog_export(shop.catalog, shop.catalog_lines, output_dir)


def predict_purchases_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run purchase prediction end to end, from raw lines to a single sorted result file."""
    shop = Shop(spark, data_dir)
    output_dir = create_scratch_folder(spark, "prediction")
    return prediction.predict_purchases_from_lines(
        shop.behavior_lines, shop.catalog_lines, output_dir
    )
