"""Cart heuristic: items a user added to the cart but didn't buy are likely to be bought next.

A (user, item) pair is open in a window that contains a cart event and no purchase for it,
regardless of order. For windows with a common end, this depends only on the pair's last cart event
and last purchase: it is open for every start after the purchase date, up to and including the cart
date. The log is therefore aggregated into these spans once, regardless of the number of windows.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.behaviors import is_behavior, behavior_event_time
from cartcast.functions.dates import date_array, midnight
from cartcast.operators.affinity import catalog_affinity, top_items_by_affinity
from cartcast.operators.candidates import aggregate_within_catalog
from cartcast.operators.events import filter_through, filter_within_window
from cartcast.operators.windows import WINDOW, explode_by_window, window_starts
from cartcast.schema import BUY, CART, EVENT, PAIR
from cartcast.settings import DECAY_TIERS, TARGET_DAY, WINDOW_STRIDE, DecayTiers

SPAN_COLUMNS = ["cart_day", "buy_day"]


def open_carts(log: DataFrame, start: date, end: date = TARGET_DAY) -> DataFrame:
    """Return the open pairs in a single window, with their `cart_rows` and `last_cart_time`."""
    events = filter_within_window(log, start, end).filter(is_behavior(CART, BUY))
    pair_stats = events.groupBy(*PAIR).agg(
        F.count("*").alias("cart_rows"),
        F.max("event_time").alias("last_cart_time"),
        F.bool_or(is_behavior(BUY)).alias("bought"),
    )
    return pair_stats.filter(~F.col("bought")).drop("bought")


def last_cart_and_purchase(log: DataFrame) -> DataFrame:
    """Return `last_cart_time` and `last_buy_time` for pairs with either. Supports streaming."""
    return (
        log.filter(is_behavior(CART, BUY))
        .groupBy(*PAIR)
        .agg(
            F.max(behavior_event_time(CART)).alias("last_cart_time"),
            F.max(behavior_event_time(BUY)).alias("last_buy_time"),
        )
    )


def cart_history(log: DataFrame, day: date) -> DataFrame:
    """Compact the log to the events the heuristic needs for windows ending on or after `day`.

    Keeps each pair's last cart event and last purchase through hour 00 of `day`, and all later ones.
    """
    time_after_cutoff = F.when(F.col("event_time") > midnight(day), F.col("event_time"))
    grouped = log.filter(is_behavior(CART, BUY)).groupBy(
        *PAIR, "behavior", time_after_cutoff
    )
    return grouped.agg(F.max("event_time").alias("event_time")).select(*EVENT)


def is_in_cart() -> Column:
    """Return whether `last_cart_time` is set and strictly later than `last_buy_time`, if any."""
    last_cart = F.col("last_cart_time")
    last_buy = F.col("last_buy_time")
    return last_cart.isNotNull() & (last_buy.isNull() | (last_cart > last_buy))


def open_spans(
    log: DataFrame, catalog: DataFrame, *, include_start: bool = True
) -> DataFrame:
    """Return the catalog pairs that are open in at least one window ending where `log` ends.

    `cart_day` and `buy_day` are the latest start dates whose windows contain the pair's last cart
    event and last purchase. If `include_start` is False, windows exclude hour 00 of their first day.
    """
    start_offset = F.lit(timedelta(microseconds=0 if include_start else 1))
    spans = aggregate_within_catalog(log, catalog, last_cart_and_purchase).select(
        *PAIR,
        (F.col("last_cart_time") - start_offset).cast("date").alias("cart_day"),
        (F.col("last_buy_time") - start_offset).cast("date").alias("buy_day"),
    )
    return spans.filter(is_open_from(F.col("cart_day")))


def is_open_from(start: Column) -> Column:
    """Return whether a span is open in the window that begins on `start`."""
    not_purchased = F.col("buy_day").isNull() | (F.col("buy_day") < start)
    return not_purchased & (start <= F.col("cart_day"))


def is_open_in_any_window(starts: Sequence[date]) -> Column:
    """Return whether a span is open in at least one of the windows."""
    return F.exists(date_array(starts), is_open_from)


def explode_open_windows(spans: DataFrame, starts: Sequence[date]) -> DataFrame:
    """Explode each span into one row per `window_start` for which it is open."""
    return explode_by_window(spans, starts, is_open_from(F.col("window_start"))).drop(
        *SPAN_COLUMNS
    )


def cart_candidates(
    log: DataFrame, catalog: DataFrame, starts: Sequence[date], end: date = TARGET_DAY
) -> DataFrame:
    """Return the open pairs in each window, restricted to catalog items."""
    spans = open_spans(filter_through(log, end), catalog)
    return explode_open_windows(spans, starts).select(*WINDOW, *PAIR)


def merged_candidates(
    log: DataFrame, catalog: DataFrame, starts: Sequence[date], end: date = TARGET_DAY
) -> DataFrame:
    """Return the catalog pairs that are open in at least one of the windows.

    This is a superset of the longest window's pairs: a shorter window can exclude an old purchase.
    """
    spans = open_spans(filter_through(log, end), catalog)
    return spans.filter(is_open_in_any_window(starts)).select(*PAIR)


def predict_purchases(
    log: DataFrame,
    catalog: DataFrame,
    day: date = TARGET_DAY,
    stride: int = WINDOW_STRIDE,
) -> DataFrame:
    """Predict purchases on `day` by merging the candidates from the log's lookback windows."""
    return merged_candidates(log, catalog, window_starts(log, stride), day)


def rank_open_carts(
    log: DataFrame,
    catalog: DataFrame,
    k: int = 5,
    day: date = TARGET_DAY,
    tiers: DecayTiers = DECAY_TIERS,
) -> DataFrame:
    """Return each user's top `k` predicted purchases by affinity."""
    affinities = catalog_affinity(log, catalog, tiers)
    predictions = predict_purchases(log, catalog, day)
    return top_items_by_affinity(affinities.join(predictions, PAIR, "left_semi"), k)
