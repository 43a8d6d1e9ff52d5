"""Exact data profiles of the log and the catalog, for validating inputs before a run."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.behaviors import count_behaviors, behavior_column_names
from cartcast.functions.dates import day_offset
from cartcast.functions.decay import decay_rate
from cartcast.operators.events import with_event_date
from cartcast.schema import BEHAVIORS, CATEGORY, ITEM
from cartcast.settings import DECAY_TIERS, PERIOD_START, DecayTiers


def daily_activity(
    log: DataFrame, start_date: date = PERIOD_START, tiers: DecayTiers = DECAY_TIERS
) -> DataFrame:
    """Summarize the log by date.

    Each row has the day offset, decay rate, event counts, distinct user and item counts, and the
    squared weight that the date contributes to affinities.
    """
    by_date = with_event_date(log).groupBy("event_date")
    daily_stats = (
        by_date.agg(*count_behaviors(), F.count_distinct("user_id").alias("users"))
        .join(by_date.agg(F.count_distinct("item_id").alias("items")), "event_date")
        .withColumn("decay_rate", decay_rate(F.col("event_date"), tiers))
    )
    sum_squared_codes = sum(
        code * code * F.col(f"n_{name}") for name, code in BEHAVIORS.items()
    )
    return daily_stats.select(
        "event_date",
        day_offset("event_date", start_date).alias("day_offset"),
        "decay_rate",
        *behavior_column_names("n"),
        "users",
        "items",
        (sum_squared_codes * F.pow("decay_rate", 2)).alias("squared_weight"),
    )


def catalog_coverage(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count each category's items in the log, in the catalog and in both, plus category mismatches.

    `misfiled_items` counts items logged under the category but cataloged only under others.
    """
    item_category_keys = [*ITEM, *CATEGORY]
    item_categories = (
        log.select(*item_category_keys, F.lit(False).alias("listed"))
        .unionByName(catalog.select(*item_category_keys, F.lit(True).alias("listed")))
        .groupBy(*item_category_keys)
        .agg(
            F.bool_or(~F.col("listed")).alias("logged"),
            F.bool_or("listed").alias("listed"),
        )
    )
    catalog_items = catalog.select(*ITEM, F.lit(True).alias("known")).distinct()
    in_log = F.col("logged")
    in_catalog = F.col("listed")
    # Each item has only one row per category, so this join is not skewed.
    return (
        item_categories.join(catalog_items, ITEM, "left")
        .groupBy(*CATEGORY)
        .agg(
            F.count_if(in_log).alias("logged_items"),
            F.count_if(in_catalog).alias("catalog_items"),
            F.count_if(in_log & in_catalog).alias("shared_items"),
            F.count_if(in_log & ~in_catalog & F.col("known")).alias("misfiled_items"),
        )
    )
