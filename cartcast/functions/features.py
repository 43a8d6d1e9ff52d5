"""Feature column expressions shared across all grains.

They expect an activity summary with the counts `n_*`, the active slots `slots_*` and the dates
`first_day`, `last_day`, `first_buy_day` and `last_buy_day`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.functions.behaviors import behavior_column_names
from cartcast.functions.ratios import or_sentinel, rounded_ratio
from cartcast.schema import BEHAVIORS
from cartcast.settings import FeatureOptions


def total_actions() -> Column:
    """Return the total action count across all four behaviors."""
    first, *rest = map(F.col, behavior_column_names("n"))
    return sum(rest, first)


def buy_rate() -> Column:
    """Return the ratio of purchases to total actions."""
    return rounded_ratio(F.col("n_buy"), total_actions()).alias("buy_rate")


def buy_slot_rate() -> Column:
    """Return the ratio of slots with a purchase to total actions."""
    return rounded_ratio(F.col("slots_buy"), total_actions()).alias("buy_slot_rate")


def behavior_flag_columns() -> list[Column]:
    """Return the `has_*` flags, indicating whether each behavior occurred."""
    return [(F.col(f"n_{name}") > 0).alias(f"has_{name}") for name in BEHAVIORS]


def repeat_buy() -> Column:
    """Return whether there were at least two purchases."""
    return (F.col("n_buy") >= 2).alias("repeat_buy")


def intensities(options: FeatureOptions) -> list[Column]:
    """Return the `intensity_*` columns: actions per active slot."""
    return _ratio_per_behavior("intensity", "n", "slots", options)


def cross_ratios(options: FeatureOptions) -> list[Column]:
    """Return the `cross_*` ratios of user totals `total_*` to group counts (never below 1)."""
    return _ratio_per_behavior("cross", "total", "n", options)


def buyer_count_or_sentinel(options: FeatureOptions) -> Column:
    """Return `buyers` if there are at least two, else the missing-value sentinel."""
    buyers = F.col("buyers")
    return or_sentinel(F.when(buyers >= 2, buyers), options.missing).alias("buyers")


def days_since_purchase(options: FeatureOptions) -> Column:
    """Return days since the first or last purchase; if none, 0 (null with sentinels disabled)."""
    days = F.datediff(F.lit(options.as_of), f"{options.purchase}_buy_day")
    sentinel = None if options.missing is None else 0
    return or_sentinel(days, sentinel).alias(f"days_since_{options.purchase}_buy")


def recency(options: FeatureOptions) -> list[Column]:
    """Return days since the first action, last action and purchase, plus the activity span."""
    as_of = F.lit(options.as_of)
    return [
        F.datediff(as_of, "first_day").alias("days_since_first"),
        F.datediff(as_of, "last_day").alias("days_since_last"),
        days_since_purchase(options),
        F.datediff("last_day", "first_day").alias("span_days"),
    ]


def _ratio_per_behavior(
    prefix: str, numerator: str, denominator: str, options: FeatureOptions
) -> list[Column]:
    return [
        or_sentinel(
            rounded_ratio(F.col(f"{numerator}_{name}"), F.col(f"{denominator}_{name}")),
            options.missing,
        ).alias(f"{prefix}_{name}")
        for name in BEHAVIORS
    ]
