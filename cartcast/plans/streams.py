"""Queries that replay a table through a streaming job and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.schema import BEHAVIOR_LOG, DELIVERIES, EVENT, TEXT_LINES
from cartcast.sources.shop import Shop
from cartcast.streaming import aggregates, carts, lateness, routing, scoring
from cartcast.workspace import create_scratch_folder


def stream_behavior_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming behavior line exactly once into a typed log partitioned by date."""
    lines = Shop(spark, data_dir).stream("behavior_lines", TEXT_LINES)
    return routing.load_behavior_lines(
        lines, create_scratch_folder(spark, "stream")
    ).wait()


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming events within the stream and against the existing log."""
    shop = Shop(spark, data_dir)
    output_dir = create_scratch_folder(spark, "stream")
    stream_df = shop.stream("behavior_delta", DELIVERIES)
    return (
        routing.pass_on_new_events(stream_df, shop.log, output_dir)
        .wait()
        .select(*EVENT)
    )


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route rows more than a day late to a separate output and report counts per delivery."""
    stream_df = Shop(spark, data_dir).stream("behavior_delta", DELIVERIES)
    return lateness.divert_late_rows(
        stream_df, create_scratch_folder(spark, "stream")
    ).wait()


def stream_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's category affinities from the log stream."""
    stream_df = Shop(spark, data_dir).stream("behavior_log", BEHAVIOR_LOG)
    return aggregates.maintain_category_affinity(
        stream_df, create_scratch_folder(spark, "stream")
    ).wait()


def stream_weekly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain behavior counts per category over sliding seven-day windows."""
    stream_df = Shop(spark, data_dir).stream("behavior_log", BEHAVIOR_LOG)
    output_dir = create_scratch_folder(spark, "stream")
    return aggregates.maintain_weekly_category_counts(stream_df, output_dir).wait()


def stream_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each item's deduplicated event counts, conversion rate and buyers."""
    stream_df = Shop(spark, data_dir).stream("behavior_log", BEHAVIOR_LOG)
    features = aggregates.maintain_item_features(
        stream_df, create_scratch_folder(spark, "stream")
    ).wait()
    return features.drop("buyer_count")


def stream_open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current set of catalog items in open carts."""
    shop = Shop(spark, data_dir)
    output_dir = create_scratch_folder(spark, "stream")
    stream_df = shop.stream("behavior_log", BEHAVIOR_LOG)
    return carts.maintain_open_carts(stream_df, shop.catalog, output_dir).wait()


def stream_cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether each cart event converts to a purchase within 24 hours or is abandoned."""
    stream_df = Shop(spark, data_dir).stream("behavior_log", BEHAVIOR_LOG)
    return carts.follow_carts(stream_df, create_scratch_folder(spark, "stream")).wait()


def stream_score_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming events on catalog items; flag those above the user's mean-based threshold."""
    shop = Shop(spark, data_dir)
    output_dir = create_scratch_folder(spark, "stream")
    stream_df = shop.stream("behavior_delta", DELIVERIES)
    return scoring.score_actions(
        stream_df, shop.log, shop.catalog, shop.item_model, output_dir
    ).wait()
