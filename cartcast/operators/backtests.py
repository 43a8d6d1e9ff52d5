"""Backtests of the cart rule.

Pairs with the same span are open in the same windows, so they are pre-aggregated by span. Windows
are then evaluated on that table, whose size is bounded by the number of date combinations.
"""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.behaviors import is_behavior
from cartcast.functions.dates import date_literal, event_date, is_any_of
from cartcast.functions.ratios import f1, precision, recall
from cartcast.operators.candidates import aggregate_within_catalog
from cartcast.operators.carts import (
    SPAN_COLUMNS,
    explode_open_windows,
    is_open_from,
    is_open_in_any_window,
    open_spans,
)
from cartcast.operators.evaluation import count_hits, holdout_purchases, with_metrics
from cartcast.operators.events import (
    filter_before,
    observed_dates,
    filter_on_days,
    purchases,
    filter_through,
    append_deliveries,
)
from cartcast.operators.windows import (
    create_dates_df,
    explode_by_window,
    sum_counts_by_group,
    window_starts,
)
from cartcast.schema import BUY, CART, PAIR
from cartcast.session import cached, create_local_df
from cartcast.settings import LAST_DAY, TARGET_DAY, WINDOW_STRIDE

SELECTION_SCHEMA = pa.schema(
    {
        "step": pa.int32(),
        "window_start": pa.date32(),
        **dict.fromkeys(["predicted", "hits", "truth"], pa.int64()),
        "f1": pa.float64(),
    }
)


def backtest_cart_rule(
    log: DataFrame,
    catalog: DataFrame,
    day: date = LAST_DAY,
    *,
    exclude_holdout_hour: bool = False
) -> DataFrame:
    """Compute the cart rule's precision and recall on the holdout `day` per logged start date.

    A window covers the rows after hour 00 of its start date through hour 00 of `day`. That last
    hour overlaps the holdout; set `exclude_holdout_hour` to exclude it from the windows. Only
    catalog items are predicted, but the ground truth includes all purchases.
    """
    spans = holdout_spans(log, catalog, day, exclude_holdout_hour)
    return evaluate_windows(spans, holdout_purchases(log, day), observed_dates(log))


def holdout_spans(
    log: DataFrame, catalog: DataFrame, day: date, exclude_hour: bool
) -> DataFrame:
    """Return the catalog pairs that the cart rule predicts for the holdout `day`, with spans."""
    history = filter_before(log, day) if exclude_hour else filter_through(log, day)
    return open_spans(history, catalog, include_start=False)


def evaluate_windows(
    spans: DataFrame, ground_truth: DataFrame, starts: Sequence[date]
) -> DataFrame:
    """Compute precision and recall of each window's open pairs against `ground_truth`."""
    counts = explode_open_windows(count_hits(spans, ground_truth, SPAN_COLUMNS), starts)
    return with_metrics(
        sum_counts_by_group(create_dates_df(spans.sparkSession, starts), counts),
        ground_truth,
    )


def backtest_holdout_items(log: DataFrame, day: date = LAST_DAY) -> DataFrame:
    """Backtest on only the items purchased in the holdout, to measure the gain from look-ahead."""
    return backtest_cart_rule(log, holdout_purchases(log, day), day)


def evaluate_prediction(
    log: DataFrame,
    deliveries: DataFrame,
    catalog: DataFrame,
    day: date = TARGET_DAY,
    stride: int = WINDOW_STRIDE,
) -> DataFrame:
    """Evaluate predictions from `log` for `day` once `deliveries` supply the rest of that day.

    Returns one row per window, with its start date as `scope`, plus a row with scope "all" for the
    merged prediction. Both predictions and ground truth are restricted to catalog items.
    """
    day_events = filter_on_days(append_deliveries(log, deliveries), [day])
    ground_truth = aggregate_within_catalog(day_events, catalog, purchases)
    spans = open_spans(filter_through(log, day), catalog)
    starts = window_starts(log, stride)
    scope_filters = {
        start.isoformat(): is_open_from(date_literal(start)) for start in starts
    }
    scope_filters["all"] = is_open_in_any_window(starts)

    matching_scopes = F.array(
        *(F.when(is_open, scope) for scope, is_open in scope_filters.items())
    )
    counts = count_hits(spans, ground_truth, SPAN_COLUMNS).select(
        F.explode(F.array_compact(matching_scopes)).alias("scope"), "predicted", "hits"
    )
    scopes = log.sparkSession.tvf.explode(F.lit(list(scope_filters))).toDF("scope")
    return with_metrics(sum_counts_by_group(scopes, counts), ground_truth).select(
        "*", f1()
    )


def rolling_cart_backtest(
    log: DataFrame, catalog: DataFrame, lookbacks: Sequence[int] = (1, 3, 7, 14)
) -> DataFrame:
    """Backtest the cart rule on every logged day, with windows that end just before that day.

    A pair's state changes only on days with a cart or purchase event. After a day with a cart
    event and no purchase, the pair is predicted until its next state change, as long as the
    lookback window includes the cart event but no earlier purchase. Both predictions and ground
    truth are restricted to catalog items.
    """
    pair_days = aggregate_within_catalog(log, catalog, _aggregate_pair_days)
    days = observed_dates(log)
    exploded_lookbacks = F.explode(F.lit(sorted(set(lookbacks))))

    last_predicted_day = F.least(
        F.date_add("cart_day", F.col("lookback_days")), F.col("next_day")
    )
    is_hit = F.col("next_bought") & (F.col("holdout_day") == F.col("next_day"))
    predictions = (
        _count_cart_intervals(pair_days)
        .withColumn("lookback_days", exploded_lookbacks)
        .withColumn(
            "holdout_day", F.explode(_days_after("cart_day", last_predicted_day))
        )
        .filter(is_open_from(F.date_sub("holdout_day", F.col("lookback_days"))))
        .filter(is_any_of(F.col("holdout_day"), days))
        .select(
            "holdout_day",
            "lookback_days",
            F.col("pairs").alias("predicted"),
            F.when(is_hit, F.col("pairs")).alias("hits"),
        )
    )
    ground_truth_counts = (
        pair_days.filter("bought")
        .groupBy(F.col("day").alias("holdout_day"))
        .agg(F.count("*").alias("truth"))
        .withColumn("lookback_days", exploded_lookbacks)
    )
    eval_grid = create_dates_df(log.sparkSession, days, "holdout_day")
    eval_grid = eval_grid.withColumn("lookback_days", exploded_lookbacks)
    return sum_counts_by_group(eval_grid, predictions, ground_truth_counts).select(
        "*", precision(), recall(), f1()
    )


def select_cart_windows(
    log: DataFrame, catalog: DataFrame, day: date = LAST_DAY, steps: int = 5
) -> DataFrame:
    """Greedily select the windows whose merged candidates maximize F1 on the holdout `day`.

    Each step adds the start date that gives the highest F1, even if F1 decreases. Ties are broken
    by the latest start date. The windows end just before `day`.
    """
    ground_truth = holdout_purchases(log, day)
    spans = open_spans(filter_before(log, day), catalog)
    starts = observed_dates(filter_before(log, day))
    ground_truth_count = ground_truth.count()
    selected_starts: list[date] = []
    result_rows = []
    with cached(count_hits(spans, ground_truth, SPAN_COLUMNS)) as span_counts:
        for step in range(1, min(steps, len(starts)) + 1):
            remaining = [start for start in starts if start not in selected_starts]
            is_covered = is_open_in_any_window(selected_starts) | is_open_from(
                F.col("window_start")
            )
            merged = explode_by_window(span_counts, remaining, is_covered).drop(
                *SPAN_COLUMNS
            )
            best = (
                sum_counts_by_group(
                    create_dates_df(log.sparkSession, remaining), merged
                )
                .withColumn("truth", F.lit(ground_truth_count))
                .withColumn("f1", F.coalesce(f1(), F.lit(0.0)))
                .orderBy(F.desc("f1"), F.desc("window_start"))
                .first()
            )
            selected_starts.append(best.window_start)
            result_rows.append((step, *best))
    return create_local_df(log.sparkSession, result_rows, SELECTION_SCHEMA)


def _aggregate_pair_days(log: DataFrame) -> DataFrame:
    """Aggregate cart and purchase events to one row per pair and `day`, with a `bought` flag."""
    return (
        log.filter(is_behavior(CART, BUY))
        .groupBy(*PAIR, event_date().alias("day"))
        .agg(F.bool_or(is_behavior(BUY)).alias("bought"))
    )


def _count_cart_intervals(pair_days: DataFrame) -> DataFrame:
    """Count cart-only pair days by date, last purchase date, and next active day and its outcome.

    Each window partition has one row per day on which the pair is active.
    """
    pair_window = Window.partitionBy(*PAIR).orderBy("day")
    interval_cols = {
        "cart_day": F.col("day"),
        "buy_day": F.max(F.when(F.col("bought"), F.col("day"))).over(pair_window),
        "next_day": F.lead("day").over(pair_window),
        "next_bought": F.lead("bought").over(pair_window),
    }
    cart_days = pair_days.withColumns(interval_cols).filter(~F.col("bought"))
    return cart_days.groupBy(*interval_cols).agg(F.count("*").alias("pairs"))


def _days_after(start_col: str, end_date: Column) -> Column:
    """Return an array of the dates from `start_col` (exclusive) to `end_date` (inclusive)."""
    offsets = F.sequence(F.lit(1), F.datediff(end_date, start_col))
    return F.transform(offsets, lambda offset: F.date_add(start_col, offset))
