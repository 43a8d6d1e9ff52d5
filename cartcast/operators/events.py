"""Filter, deduplicate and aggregate behavior log events."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.behaviors import is_behavior, behavior_event_time
from cartcast.functions.dates import day_offset, event_date, is_any_of, midnight
from cartcast.operators.joins import (
    repartition_for_aggregation,
    fits_broadcast,
    estimate_partition_count,
)
from cartcast.schema import BEHAVIORS, BUY, EVENT, PAIR
from cartcast.settings import PERIOD_START


def filter_before(log: DataFrame, day: date) -> DataFrame:
    """Return rows before hour 00 of `day`, i.e. the data available at the start of that day."""
    return log.filter(F.col("event_time") < midnight(day))


def filter_since(log: DataFrame, day: date) -> DataFrame:
    """Return rows at or after hour 00 of `day`."""
    return log.filter(F.col("event_time") >= midnight(day))


def filter_through(log: DataFrame, day: date) -> DataFrame:
    """Return rows up to and including hour 00 of `day`, where lookback windows end."""
    return log.filter(F.col("event_time") <= midnight(day))


def filter_on_days(log: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return rows on the given dates, using file skipping and `event_date` partition pruning."""
    if not days:
        return log.filter(F.lit(False))
    date_col = F.col("event_date") if "event_date" in log.columns else event_date()
    end = midnight(max(days)) + F.lit(timedelta(days=1))
    return filter_since(log, min(days)).filter(
        (F.col("event_time") < end) & is_any_of(date_col, days)
    )


def filter_within_window(log: DataFrame, start: date, end: date) -> DataFrame:
    """Return rows from hour 00 of `start` through hour 00 of `end`, inclusive."""
    return filter_through(filter_since(log, start), end)


def append_deliveries(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Append all delivered rows to the log without deduplicating redelivered ones."""
    return log.unionByName(deliveries.select(*log.columns))


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `keys`."""
    return df.select(*keys).distinct()


def mark_ids_non_nullable(log: DataFrame) -> DataFrame:
    """Filter out null IDs so the optimizer knows both ID columns are non-null.

    This stops joins on user and on item from pushing down different null filters, so a query that
    uses the same aggregate for both shuffles it only once.
    """
    return log.filter(F.isnotnull("user_id") & F.isnotnull("item_id"))


def dedupe_events(log: DataFrame) -> DataFrame:
    """Deduplicate events. Rows that differ only in geohash or category count as duplicates."""
    return distinct_keys(
        repartition_for_aggregation(mark_ids_non_nullable(log), EVENT), EVENT
    )


def purchases(log: DataFrame) -> DataFrame:
    """Return the distinct (user, item) pairs with a purchase."""
    return distinct_keys(log.filter(is_behavior(BUY)), PAIR)


def observed_dates(log: DataFrame) -> list[date]:
    """Collect the sorted distinct event dates. Size is bounded by date range, not row count."""
    return sorted(log.agg(F.collect_set(event_date())).first()[0])


def with_event_date(log: DataFrame) -> DataFrame:
    """Add `event_date`, the partition column of stored logs."""
    return log.withColumn("event_date", event_date())


def rebalance_by_date(log: DataFrame) -> DataFrame:
    """Add `event_date` and rebalance on it to reduce the number of output files per date.

    Unlike a repartition, the rebalance splits a date that is too large for one task.
    """
    return with_event_date(log).hint("rebalance", "event_date")


def dedupe_and_partition_by_date(log: DataFrame) -> DataFrame:
    """Deduplicate events, add `event_date` and repartition to write few files per date.

    A large log is range-partitioned by time into partitions of bounded size. Duplicates land in the
    same partition, so a single shuffle handles both deduplication and clustering by date.
    """
    if fits_broadcast(log):
        return rebalance_by_date(dedupe_events(log))
    partitioned = mark_ids_non_nullable(log).repartitionByRange(
        estimate_partition_count(log), "event_time", *PAIR
    )
    return with_event_date(distinct_keys(partitioned, EVENT))


def last_action(log: DataFrame) -> DataFrame:
    """Return each pair's latest action, breaking ties within an hour by highest behavior code."""
    latest_by_behavior = log.groupBy(*PAIR).agg(
        *(
            F.max(behavior_event_time(code)).alias(name)
            for name, code in BEHAVIORS.items()
        )
    )
    latest_time = F.greatest(*BEHAVIORS)
    behavior = F.greatest(
        *(F.when(F.col(name) == latest_time, code) for name, code in BEHAVIORS.items())
    )
    return latest_by_behavior.select(
        *PAIR, behavior.alias("behavior"), latest_time.alias("event_time")
    )


def event_boundaries(
    log: DataFrame, keys: Sequence[str] = PAIR, origin: date = PERIOD_START
) -> DataFrame:
    """Return each key's first, last and first-purchase times, with day offsets from `origin`."""
    boundary_times = log.groupBy(*keys).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.min(behavior_event_time(BUY)).alias("first_buy_time"),
    )
    prefixes = ("first", "last", "first_buy")
    return boundary_times.withColumns(
        {f"{prefix}_day": day_offset(f"{prefix}_time", origin) for prefix in prefixes}
    )


def behavior_audience(log: DataFrame, key: str) -> DataFrame:
    """Return the distinct values of `key` per behavior, with that behavior's `audience_size`."""
    members = distinct_keys(
        log.filter(is_behavior(*BEHAVIORS.values())), ["behavior", key]
    )
    # Safe to broadcast: one row per behavior, so four at most.
    audience_sizes = members.groupBy("behavior").agg(
        F.count("*").alias("audience_size")
    )
    return members.join(F.broadcast(audience_sizes), "behavior")


def behavior_audiences(log: DataFrame) -> DataFrame:
    """Return the distinct users and items per behavior, distinguished by the `side` column."""
    users, items = (
        behavior_audience(log, f"{side}_id").select(
            F.lit(side).alias("side"),
            "behavior",
            F.col(f"{side}_id").alias("member_id"),
            "audience_size",
        )
        for side in ("user", "item")
    )
    return users.unionByName(items)
