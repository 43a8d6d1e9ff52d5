"""Nested look-back windows with different start dates and a shared end date.

A window runs from hour 00 of its start through hour 00 of the end day. The starts are a short
list of constants, so all windows are computed in one pass over the log without a range join.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.functions.behaviors import count_behaviors, is_behavior, sum_columns
from cartcast.functions.dates import date_array, date_literal, event_date, midnight
from cartcast.functions.features import total_actions
from cartcast.operators.activity import COUNT_COLUMNS, repartition_by_slot
from cartcast.operators.events import observed_dates, filter_through
from cartcast.operators.joins import repartition_for_aggregation
from cartcast.schema import BUY, CART, PAIR, USER
from cartcast.settings import TARGET_DAY, WINDOW_STRIDE

WINDOW = ["window_start"]
# With more windows than this, a row of counts for all of them is too wide for Spark's codegen.
MAX_WINDOWS_SIDE_BY_SIDE = 12


def window_starts(log: DataFrame, stride: int = WINDOW_STRIDE) -> list[date]:
    """Select window starts from the dates on which the log has rows of any behavior."""
    return select_window_starts(observed_dates(log), stride)


def select_window_starts(
    days: Iterable[date], stride: int = WINDOW_STRIDE
) -> list[date]:
    """Return every `stride`-th date, starting with the earliest and excluding the latest."""
    if stride < 1:
        raise ValueError(f"stride must be at least 1, not {stride}")
    return sorted(days)[:-1:stride]


def create_dates_df(
    spark: SparkSession, days: Sequence[date], name: str = "window_start"
) -> DataFrame:
    """Create a DataFrame with one row per date."""
    return spark.range(1, numPartitions=1).select(
        F.explode(date_array(days)).alias(name)
    )


def explode_by_window(
    df: DataFrame, starts: Sequence[date], condition: Column
) -> DataFrame:
    """Explode each row into one row per `window_start` that satisfies `condition`."""
    return df.withColumn("window_start", F.explode(date_array(starts))).filter(
        condition
    )


def assign_windows(
    log: DataFrame, starts: Sequence[date], end: date = TARGET_DAY
) -> DataFrame:
    """Explode each log row into one row per window that contains it, adding `window_start`."""
    return explode_by_window(
        filter_through(log, end), starts, F.col("window_start") <= event_date()
    )


def sum_counts_by_group(groups: DataFrame, *count_dfs: DataFrame) -> DataFrame:
    """Sum the count columns of `count_dfs` for each row of `groups`, defaulting to 0."""
    keys = groups.columns
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), [groups, *count_dfs]
    )
    count_cols = [column for column in unioned.columns if column not in keys]
    return unioned.groupBy(*keys).agg(
        *(F.coalesce(F.sum(column), F.lit(0)).alias(column) for column in count_cols)
    )


def pair_window_counts(
    log: DataFrame, starts: Sequence[date], end: date = TARGET_DAY
) -> DataFrame:
    """Count the rows of each behavior per window and user-item pair active in that window.

    Counts are pre-aggregated by day, then shuffled by pair once rather than once per window.
    A small number of windows is summed in a single wide aggregation.
    """
    by_day = repartition_by_slot(filter_through(log, end), PAIR, "day").groupBy(
        *PAIR, "event_time"
    )
    daily = repartition_for_aggregation(by_day.agg(*count_behaviors()), PAIR)
    if not 0 < len(starts) <= MAX_WINDOWS_SIDE_BY_SIDE:
        return (
            assign_windows(daily, starts, end)
            .groupBy(*WINDOW, *PAIR)
            .agg(*sum_columns(*COUNT_COLUMNS))
        )

    def sum_counts_since(start: date) -> Column:
        in_window = F.col("event_time") >= midnight(start)
        sums = (
            F.coalesce(F.sum(F.when(in_window, F.col(c))), F.lit(0)).alias(c)
            for c in COUNT_COLUMNS
        )
        return F.struct(date_literal(start).alias("window_start"), *sums)

    window_structs = F.array(*map(sum_counts_since, starts)).alias("windows")
    counts = daily.groupBy(*PAIR).agg(window_structs)
    exploded = counts.select(*PAIR, F.inline("windows")).filter(total_actions() > 0)
    return exploded.select(*WINDOW, *PAIR, *COUNT_COLUMNS)


def window_activity(
    log: DataFrame, starts: Sequence[date], end: date = TARGET_DAY
) -> DataFrame:
    """Count cart and purchase rows per window, along with their distinct pairs and users.

    Because the windows share an end date, a pair or user is in a window exactly when its latest
    row is. Counts are therefore pre-aggregated by day, and only those are exploded by window.
    """
    actions = (
        filter_through(log, end)
        .filter(is_behavior(CART, BUY))
        .withColumn("day", event_date())
    )

    def count_by_latest_day(keys: Sequence[str], name: str) -> DataFrame:
        latest = actions.groupBy(*keys).agg(F.max("day").alias("day"))
        return latest.groupBy("day").agg(F.count("*").alias(name))

    row_counts = actions.groupBy("day").agg(
        F.count_if(is_behavior(CART)).alias("cart_rows"),
        F.count_if(is_behavior(BUY)).alias("buy_rows"),
    )
    daily = [
        row_counts,
        count_by_latest_day(PAIR, "pairs"),
        count_by_latest_day(USER, "users"),
    ]
    in_window = F.col("window_start") <= F.col("day")
    exploded = (
        explode_by_window(counts, starts, in_window).drop("day") for counts in daily
    )
    return sum_counts_by_group(create_dates_df(log.sparkSession, starts), *exploded)
