"""Analyze conversion from view to cart to purchase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions.behaviors import is_behavior, behavior_event_time
from cartcast.functions.dates import hours_between
from cartcast.operators.events import dedupe_events
from cartcast.schema import BUY, CART, CATEGORY, PAIR, VIEW


def conversion_funnel(log: DataFrame) -> DataFrame:
    """Count the pairs per category and how many were viewed, then carted, then purchased.

    Events in the same hour count as being in order. Only a pair's first view and last purchase
    matter: it completes the funnel if any cart event falls between the two.
    """
    funnel_keys = [*CATEGORY, *PAIR]
    bounds = log.groupBy(*funnel_keys).agg(
        F.min(behavior_event_time(VIEW)).alias("first_view"),
        F.max(behavior_event_time(BUY)).alias("last_buy"),
    )
    # Each array holds distinct hours, so its size is bounded by the log's time range.
    carts = (
        log.filter(is_behavior(CART))
        .groupBy(*funnel_keys)
        .agg(F.collect_set("event_time").alias("cart_times"))
    )
    first_cart = F.array_min(
        F.filter("cart_times", lambda cart_time: cart_time >= F.col("first_view"))
    )
    stages = bounds.join(carts, funnel_keys, "left").withColumn(
        "first_cart", first_cart
    )
    return stages.groupBy(*CATEGORY).agg(
        F.count("*").alias("pairs"),
        F.count("first_view").alias("viewed"),
        F.count("first_cart").alias("carted"),
        F.count_if(F.col("first_cart") <= F.col("last_buy")).alias("bought"),
    )


def cart_to_purchase_delay(log: DataFrame) -> DataFrame:
    """Match each distinct purchase to the pair's latest cart event at or before it, if any.

    This as-of join is a running maximum over the pair's distinct events (at most two per hour).
    """
    running_window = Window.partitionBy(*PAIR).orderBy("event_time")
    return (
        dedupe_events(log.filter(is_behavior(CART, BUY)))
        .withColumn("cart_time", F.max(behavior_event_time(CART)).over(running_window))
        .filter(is_behavior(BUY))
        .select(
            *PAIR,
            F.col("event_time").alias("buy_time"),
            "cart_time",
            hours_between("cart_time", "event_time").alias("delay_hours"),
        )
    )
