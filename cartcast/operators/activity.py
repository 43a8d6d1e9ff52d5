"""Activity summaries and the individual feature groups derived from them, at any grain.

These functions don't deduplicate their input: pass the raw log to include duplicates, or its
distinct events to count each once. A key's history is never collected into a list. It is
pre-aggregated by time slot (hour or day), which spreads hot keys such as guest accounts or promoted
items across partitions. The partition count scales with the log to bound the groups per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.functions import features as feature
from cartcast.functions.behaviors import (
    count_behaviors,
    is_behavior,
    behavior_column_names,
    sum_columns,
)
from cartcast.functions.dates import event_date
from cartcast.operators.events import mark_ids_non_nullable
from cartcast.operators.joins import (
    materialize_for_reuse,
    repartition_for_aggregation,
    lookup_join,
)
from cartcast.schema import BEHAVIORS, BUY, PAIR, USER
from cartcast.settings import DEFAULT_FEATURES, FeatureOptions

COUNT_COLUMNS = behavior_column_names("n")
SLOT_COLUMNS = behavior_column_names("slots")
BOUNDARY_DAY_COLUMNS = ["first_day", "last_day", "first_buy_day", "last_buy_day"]
AFTER_FIRST_BUY = "events_after_first_buy"


def behavior_counts(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows of each behavior per key (`n_*`)."""
    return log.groupBy(*keys).agg(*count_behaviors())


def one_hot_behaviors(log: DataFrame) -> DataFrame:
    """One-hot encode each row's behavior into the `n_*` count columns."""
    return log.withColumns(
        {
            f"n_{name}": is_behavior(code).cast("long")
            for name, code in BEHAVIORS.items()
        }
    )


def aggregate_by_slot(
    counts: DataFrame, keys: Sequence[str], slot: str, *extra_cols: str
) -> DataFrame:
    """Sum counts per key and slot (hour or day), truncating `event_time` to the slot start."""
    grouped = _truncate_to_slot(counts, slot).groupBy(*keys, "event_time")
    return grouped.agg(*sum_columns(*COUNT_COLUMNS, *extra_cols))


def repartition_by_slot(df: DataFrame, keys: Sequence[str], slot: str) -> DataFrame:
    """Repartition by key and slot (hour or day), truncating `event_time` to the slot start."""
    return repartition_for_aggregation(
        _truncate_to_slot(df, slot), [*keys, "event_time"]
    )


def hourly_counts(log: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute `n_*` per user, item and hour, the only log input to pair, user and item features.

    `extra_aggs` are additional aggregate expressions over each group's log rows.
    """
    counts = one_hot_behaviors(
        repartition_by_slot(mark_ids_non_nullable(log), PAIR, "hour")
    )
    return counts.groupBy(*PAIR, "event_time").agg(
        *sum_columns(*COUNT_COLUMNS), *extra_aggs
    )


def binarize_counts(hourly: DataFrame) -> DataFrame:
    """Cap each hourly behavior count at 1, so that only distinct events are counted."""
    return hourly.withColumns(
        {count: F.least(count, F.lit(1)) for count in COUNT_COLUMNS}
    )


def summarize_slots(
    slot_counts: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Aggregate per-slot counts into one activity summary per key."""
    slot_aggs = [
        F.count_if(F.col(count) > 0).alias(name)
        for count, name in zip(COUNT_COLUMNS, SLOT_COLUMNS)
    ]
    return slot_counts.groupBy(*keys).agg(
        *sum_columns(*COUNT_COLUMNS, *extra_cols), *slot_aggs, *boundary_days()
    )


def summarize_counts(
    counts: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Aggregate counts partitioned with `repartition_by_slot` into one activity summary per key."""
    slot_counts = roll_up_counts(counts, [*keys, "event_time"], *extra_cols)
    return summarize_slots(
        repartition_for_aggregation(slot_counts, keys), keys, *extra_cols
    )


def activity_summary(
    log: DataFrame, keys: Sequence[str], slot: str = "hour"
) -> DataFrame:
    """Compute behavior counts, active slot counts and boundary days per key."""
    return summarize_counts(
        one_hot_behaviors(repartition_by_slot(log, keys, slot)), keys
    )


def boundary_days() -> list[Column]:
    """Return aggregate expressions over counts for the first and last action and purchase dates."""
    time = F.col("event_time")
    buy_time = F.when(F.col("n_buy") > 0, time)
    bounds = [F.min(time), F.max(time), F.min(buy_time), F.max(buy_time)]
    return [
        bound.cast("date").alias(name)
        for bound, name in zip(bounds, BOUNDARY_DAY_COLUMNS)
    ]


def merged_boundary_days() -> list[Column]:
    """Return aggregate expressions that merge the boundary days of partial summaries."""
    earliest = [F.min(day).alias(day) for day in ("first_day", "first_buy_day")]
    latest = [F.max(day).alias(day) for day in ("last_day", "last_buy_day")]
    return earliest + latest


def mark_after_first_purchase(
    hourly: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Add a column counting each hour's events that follow the pair's first purchase.

    Purchases are ordered last within an hour, so only additional purchases count in the hour of
    the first one. Each window partition has one row per active hour, regardless of the pair's
    event count. `num_partitions` overrides the default partition count.
    """
    hour = F.col("event_time")
    first_buy = F.min(F.when(F.col("n_buy") > 0, hour)).over(Window.partitionBy(*PAIR))
    events_after = (
        F.when(hour > F.col("_first_buy"), feature.total_actions())
        .when(hour == F.col("_first_buy"), F.col("n_buy") - 1)
        .otherwise(0)
    )
    by_pair = (
        repartition_for_aggregation(hourly, PAIR)
        if num_partitions is None
        else hourly.repartition(num_partitions, *PAIR)
    )
    with_first_buy = by_pair.withColumn("_first_buy", first_buy)
    return with_first_buy.select(*hourly.columns, events_after.alias(AFTER_FIRST_BUY))


def roll_up_counts(
    counts: DataFrame, keys: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Sum `n_*` and `extra_cols` to a coarser grain."""
    return counts.groupBy(*keys).agg(*sum_columns(*COUNT_COLUMNS, *extra_cols))


def user_totals(counts: DataFrame) -> DataFrame:
    """Sum the behavior counts per user (`total_*`)."""
    return roll_up_counts(counts, USER).toDF(*USER, *behavior_column_names("total"))


def attach_user_totals(
    aggregated: DataFrame, source: DataFrame, weights: DataFrame | None = None
) -> DataFrame:
    """Join per-user totals onto `aggregated`, a roll-up of the counts in `source`.

    If `aggregated` is expensive to compute, it is materialized and summed to avoid rescanning a
    large log. Otherwise `source` is summed directly to avoid repeating the aggregation. `source`
    is also summed directly when it is already aggregated per user and the users' `weights` are
    passed for `lookup_join`.
    """
    if weights is not None:
        return lookup_join(aggregated, user_totals(source), USER, weights=weights)
    materialized = materialize_for_reuse(aggregated, "counts")
    return lookup_join(
        materialized,
        user_totals(source if materialized is aggregated else materialized),
        USER,
    )


def buyer_counts(log: DataFrame, key: str) -> DataFrame:
    """Count distinct `buyers` for each item or category with at least one purchase."""
    purchases = log.filter(is_behavior(BUY))
    return purchases.groupBy(key).agg(F.count_distinct("user_id").alias("buyers"))


def behavior_flags(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag which behaviors occur for each key (`has_*`)."""
    return behavior_counts(log, keys).select(*keys, *feature.behavior_flag_columns())


def repeat_purchase(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag whether each key has at least two purchase rows (`repeat_buy`)."""
    return behavior_counts(log, keys).select(*keys, feature.repeat_buy())


def active_slots(
    log: DataFrame, keys: Sequence[str], options: FeatureOptions = DEFAULT_FEATURES
) -> DataFrame:
    """Count the distinct active hours or days per key and behavior (`slots_*`)."""
    return activity_summary(log, keys, options.slot).select(*keys, *SLOT_COLUMNS)


def conversion(
    log: DataFrame, keys: Sequence[str], options: FeatureOptions = DEFAULT_FEATURES
) -> DataFrame:
    """Compute each key's purchases (`buy_rate`) and purchase slots (`buy_slot_rate`) per action."""
    summary = activity_summary(log, keys, options.slot)
    return summary.select(*keys, feature.buy_rate(), feature.buy_slot_rate())


def intensity(
    log: DataFrame, keys: Sequence[str], options: FeatureOptions = DEFAULT_FEATURES
) -> DataFrame:
    """Compute the actions per active slot for each key and behavior (`intensity_*`)."""
    return activity_summary(log, keys, options.slot).select(
        *keys, *feature.intensities(options)
    )


def recency(
    log: DataFrame, keys: Sequence[str], options: FeatureOptions = DEFAULT_FEATURES
) -> DataFrame:
    """Compute days since each key's first action, last action and purchase, and the days between."""
    days = one_hot_behaviors(log).groupBy(*keys).agg(*boundary_days())
    return days.select(*keys, *feature.recency(options))


def cross_ratios(
    log: DataFrame, keys: Sequence[str], options: FeatureOptions = DEFAULT_FEATURES
) -> DataFrame:
    """Divide the user's behavior counts by the key's (`cross_*`). `keys` must include `user_id`."""
    counts = attach_user_totals(behavior_counts(log, keys), one_hot_behaviors(log))
    return counts.select(*keys, *feature.cross_ratios(options))


def distinct_buyers(
    log: DataFrame, key: str, options: FeatureOptions = DEFAULT_FEATURES
) -> DataFrame:
    """Count `buyers` per logged item or category, using the missing-value sentinel if under two."""
    buyer = F.when(is_behavior(BUY), F.col("user_id"))
    counts = log.groupBy(key).agg(F.count_distinct(buyer).alias("buyers"))
    return counts.select(key, feature.buyer_count_or_sentinel(options))


def events_after_first_purchase(log: DataFrame) -> DataFrame:
    """Count each pair's events of any behavior after its first purchase; 0 if never purchased."""
    hourly = mark_after_first_purchase(hourly_counts(log))
    return hourly.groupBy(*PAIR).agg(*sum_columns(AFTER_FIRST_BUY))


def _truncate_to_slot(df: DataFrame, slot: str) -> DataFrame:
    start_of_day = event_date().cast("timestamp_ntz")
    return df if slot == "hour" else df.withColumn("event_time", start_of_day)
