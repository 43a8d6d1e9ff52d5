"""Approximate aggregations that shuffle bounded-size, mergeable sketches instead of raw ids."""

import math
from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.behaviors import is_behavior
from cartcast.functions.dates import date_literal, event_date
from cartcast.operators.events import filter_through
from cartcast.operators.windows import WINDOW, explode_by_window
from cartcast.schema import BUY, CATEGORY, ITEM
from cartcast.settings import TARGET_DAY

# 2**14 HyperLogLog buckets give a standard error of 0.8%. Small sets stay sparse and near exact.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
KEY_KINDS = ("user", "item", "category")
# Keeps the total across kinds below 128 groups, where Spark falls back to sort-based aggregation.
SKETCHES_PER_KIND = 32


def approx_audience_sizes(
    log: DataFrame, starts: Sequence[date], end: date = TARGET_DAY
) -> DataFrame:
    """Return exact row counts and approximate distinct users and items per window and behavior.

    Each row is added only to the sketch of the shortest window that contains it. Longer windows
    merge the sketches of the shorter ones.
    """
    starts_desc = map(date_literal, sorted(starts, reverse=True))
    matching_starts = (F.when(event_date() >= start, start) for start in starts_desc)
    segment_start = F.coalesce(*matching_starts, F.lit(None).cast("date"))
    segments = (
        filter_through(log, end)
        .groupBy(segment_start.alias("segment"), "behavior")
        .agg(
            F.count("*").alias("n_rows"),
            _hll_sketch("user_id").alias("users"),
            _hll_sketch("item_id").alias("items"),
        )
    )
    return (
        explode_by_window(segments, starts, F.col("window_start") <= F.col("segment"))
        .groupBy(*WINDOW, "behavior")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            _estimate_distinct_count(F.hll_union_agg("users")).alias("users"),
            _estimate_distinct_count(F.hll_union_agg("items")).alias("items"),
        )
    )


def approx_item_audiences(log: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct visitors and buyers per item."""
    buyer_id = F.when(is_behavior(BUY), F.col("user_id"))
    return log.groupBy(*ITEM).agg(
        F.count("*").alias("n_rows"),
        _estimate_distinct_count(_hll_sketch("user_id")).alias("visitors"),
        _estimate_distinct_count(_hll_sketch(buyer_id)).alias("buyers"),
    )


def approx_affinity_quantiles(
    affinities: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the exact user count and approximate affinity quantiles per category."""
    probabilities = [pct / 100 for pct in percentiles]
    quantiles = F.percentile_approx("affinity", probabilities, QUANTILE_ACCURACY)
    return affinities.groupBy(*CATEGORY).agg(
        F.count("*").alias("users"),
        *(quantiles[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)),
    )


def approx_heavy_keys(log: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find users, items and categories with a row fraction of at least `min_support`, in one scan.

    Ids are hashed into several frequent-items sketches per kind, so no single task merges them all.
    `est_rows` never underestimates, and overestimates by at most `min_support / 4` of the total row
    count. The result may therefore include keys with support as low as `0.75 * min_support`.
    """
    # For a sketch that tracks n ids, the error per id is less than 3.5 / n of its row count.
    capacity = math.ceil(4 * 3.5 / min_support)
    map_args = (
        column for kind in KEY_KINDS for column in (F.lit(kind), F.col(f"{kind}_id"))
    )
    return (
        log.select(F.explode(F.create_map(*map_args)).alias("kind", "id"))
        .groupBy("kind", F.pmod(F.xxhash64("id"), F.lit(SKETCHES_PER_KIND)))
        .agg(
            F.expr(f"approx_top_k(id, {capacity}, {capacity}) AS top"),
            F.count("*").alias("rows"),
        )
        .withColumn("total_rows", F.sum("rows").over(Window.partitionBy("kind")))
        .select("kind", F.inline("top").alias("id", "est_rows"), "total_rows")
        .filter(
            F.col("est_rows") >= F.lit(Decimal(str(min_support))) * F.col("total_rows")
        )
    )


def _hll_sketch(id_col: Column | str) -> Column:
    return F.hll_sketch_agg(id_col, HLL_PRECISION)


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count of a sketch, independent of row order and duplicates.

    An unmerged sketch bases its estimate on its update history. Unioning it with itself forces an
    estimate based only on its buckets.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
