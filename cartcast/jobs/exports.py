"""Plain-text exports for consumers that don't read Parquet."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.behaviors import is_behavior
from cartcast.functions.dates import event_date
from cartcast.jobs.prediction import publish_cart_candidates
from cartcast.jobs.report import show_each
from cartcast.operators.events import distinct_keys
from cartcast.operators.joins import fits_broadcast
from cartcast.operators.recommend import recommend_items, user_batch
from cartcast.operators.scoring import FactorModel
from cartcast.schema import BUY, CART, EVENT, ITEM, PAIR, USER, USER_CATEGORY
from cartcast.session import run_concurrently
from cartcast.settings import (
    LIFT,
    TARGET_DAY,
    TOP_CATEGORIES,
    USER_BATCHES,
    WINDOW_STRIDE,
)
from cartcast.sources.results import read_file_heads, write_partitioned, write_result
from cartcast.workspace import create_scratch_folder

PREVIEW_PAIRS = 10


def recommend_and_export(
    log: DataFrame,
    catalog: DataFrame,
    category_model: FactorModel,
    item_model: FactorModel,
    output: str,
    k: int = TOP_CATEGORIES,
    lift: float = LIFT,
    day: date = TARGET_DAY,
    stride: int = WINDOW_STRIDE,
    batches: int = USER_BATCHES,
) -> None:
    """Compute two-stage item recommendations and write them with `export_text_results`.

    The log is scanned twice: once for user-item pairs and once for everything else. The pairs have
    by far the highest cardinality, so they are aggregated separately to avoid sharing task memory.
    """
    categories, carts = _extract_categories_and_carts(log, catalog)
    interactions = [categories, distinct_keys(log, PAIR)]
    pairs = recommend_items(
        log, catalog, category_model, item_model, k, lift, ratings=interactions
    )
    export_text_results(pairs, carts, catalog, output, day, stride, batches)


def export_text_results(
    recommendations: DataFrame,
    log: DataFrame,
    catalog: DataFrame,
    output: str,
    day: date = TARGET_DAY,
    stride: int = WINDOW_STRIDE,
    batches: int = USER_BATCHES,
) -> None:
    """Write three CSV outputs with one `user_id,item_id` line per pair, and preview the batches.

    `recommendations` contains the recommended pairs, one file per task. `batches` contains the
    same pairs in one sorted file per batch of users, so more `batches` give smaller files.
    `windows` contains the open carts in one sorted file per window start.
    """

    def write_recommendations() -> None:
        pairs = write_result(
            recommendations.select(*PAIR), f"{output}/recommendations", "csv"
        )
        batched = pairs.select("*", user_batch(batches))
        path = f"{output}/batches"
        write_partitioned(
            batched, path, ["batch"], "csv", order_by=PAIR, single_files=True
        )
        previews = read_file_heads(log.sparkSession, path, "batch", PREVIEW_PAIRS)
        show_each("Batches", previews, "batch", PAIR, PREVIEW_PAIRS)

    publish_windows = partial(
        publish_cart_candidates, file_format="csv", single_files=True
    )
    run_concurrently(
        log.sparkSession,
        write_recommendations,
        partial(publish_windows, log, catalog, output, day, stride),
    )


def _extract_categories_and_carts(
    log: DataFrame, catalog: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Extract distinct user-category pairs and a reduced log with the same cart lists in one scan.

    The reduced log keeps distinct cart and purchase events, filtered to catalog items before the
    shuffle if the catalog can be broadcast. Other rows keep only their date, since a window may
    start on it.
    """
    items, is_relevant = distinct_keys(catalog, ITEM), is_behavior(CART, BUY)
    if fits_broadcast(items):
        log = log.join(
            F.broadcast(items.withColumn("_listed", F.lit(True))), ITEM, "left"
        )
        is_relevant &= F.col("_listed")
    action_cols = [F.when(is_relevant, F.col(name)) for name in [*PAIR, "behavior"]]
    event_time = F.when(is_relevant, F.col("event_time")).otherwise(
        event_date().cast("timestamp_ntz")
    )

    columns = ["is_event", *USER, "product_id", "behavior", "event_time"]
    category_cols = [F.lit(False), *USER_CATEGORY, F.lit(None), F.lit(None)]
    event_cols = [F.lit(True), *action_cols, event_time]
    stacked = log.select(
        F.stack(F.lit(2), *category_cols, *event_cols).alias(*columns)
    ).distinct()
    folder = create_scratch_folder(log.sparkSession, "categories-and-carts")
    materialized = write_partitioned(stacked, f"{folder}/rows", ["is_event"])
    return (
        materialized.filter("NOT is_event")
        .select(*USER, "product_id")
        .toDF(*USER_CATEGORY),
        materialized.filter("is_event").drop("is_event").toDF(*EVENT),
    )
