"""Approximate aggregation queries. Their estimation error is tested against exact counts."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.operators import sketches
from cartcast.operators.affinity import user_category_affinity
from cartcast.operators.windows import window_starts
from cartcast.sources.shop import Shop


def approx_audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and item counts per behavior and weekly window."""
    log = Shop(spark, data_dir).log
    return sketches.approx_audience_sizes(log, window_starts(log))


def approx_item_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitor and buyer counts per item."""
    return sketches.approx_item_audiences(Shop(spark, data_dir).log)


def approx_affinity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of affinity per category."""
    return sketches.approx_affinity_quantiles(
        user_category_affinity(Shop(spark, data_dir).log)
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users, items and categories with at least 0.2% of the log rows."""
    return sketches.approx_heavy_keys(Shop(spark, data_dir).log)
