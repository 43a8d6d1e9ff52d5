"""Streaming aggregations that maintain behavior counts and affinities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions import features as feature
from cartcast.functions.behaviors import count_behaviors
from cartcast.functions.decay import squared_weight
from cartcast.operators.activity import COUNT_COLUMNS, behavior_counts
from cartcast.operators.events import distinct_keys, purchases
from cartcast.operators.joins import anti_join
from cartcast.operators.windows import sum_counts_by_group
from cartcast.schema import CATEGORY, EVENT, ITEM, PAIR, USER_CATEGORY
from cartcast.settings import DECAY_TIERS, DEFAULT_FEATURES, DecayTiers
from cartcast.sources.tables import Table
from cartcast.streaming.routing import append_new_events, event_table
from cartcast.streaming.runner import (
    RunningStream,
    append_once,
    start_foreach_batch,
    upsert_groups,
)


def maintain_category_affinity(
    rows: DataFrame,
    output: str,
    interval: str | None = None,
    tiers: DecayTiers = DECAY_TIERS,
) -> RunningStream:
    """Maintain `n_rows` and `affinity` per user and category in the `category_affinity` table."""
    affinities = rows.groupBy(*USER_CATEGORY).agg(
        F.count("*").alias("n_rows"),
        F.sqrt(F.sum(squared_weight(tiers))).alias("affinity"),
    )
    return upsert_groups(
        affinities, USER_CATEGORY, f"{output}/category_affinity", interval
    )


def maintain_weekly_category_counts(
    rows: DataFrame, output: str, interval: str | None = None
) -> RunningStream:
    """Maintain behavior counts per category and seven-day sliding window in `weekly_counts`."""
    sliding_window = F.window("event_time", "7 days", "1 day")
    counts = (
        rows.groupBy(sliding_window, *CATEGORY)
        .agg(*count_behaviors())
        .select(
            F.col("window.start").cast("date").alias("window_start"),
            *CATEGORY,
            *COUNT_COLUMNS,
        )
    )
    return upsert_groups(
        counts, ["window_start", *CATEGORY], f"{output}/weekly_counts", interval
    )


def maintain_item_features(
    rows: DataFrame, output: str, interval: str | None = None
) -> RunningStream:
    """Maintain event counts, conversion rate and buyer count per item in `item_features`.

    Events and buyers are deduplicated against the `item_events` and `item_buyers` tables before
    being added to the stored counts. `buyer_count` is the raw count for the `buyers` feature.
    """
    spark = rows.sparkSession
    events = event_table(rows, f"{output}/item_events")
    buyers = Table.ensure(spark, f"{output}/item_buyers", rows.select(*PAIR).schema)
    schema = _compute_item_features(events.read(), buyers.read()).schema
    item_features = Table.ensure(spark, f"{output}/item_features", schema, key=ITEM)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_events(events, batch_df, batch_id)
        new_events = events.last_appended()
        append_once(
            buyers, anti_join(purchases(new_events), buyers.read(), PAIR), batch_id
        )
        stored_counts = item_features.lookup(new_events).select(
            *ITEM, *COUNT_COLUMNS, "buyer_count"
        )
        item_features.upsert(
            _compute_item_features(new_events, buyers.last_appended(), stored_counts),
            batch_id=batch_id,
        )

    return start_foreach_batch(
        rows.select(*EVENT), process_batch, item_features, interval
    )


def _compute_item_features(
    new_events: DataFrame, new_buyers: DataFrame, *stored_counts: DataFrame
) -> DataFrame:
    """Compute features for items with new events, adding the new counts to any stored counts."""
    counts = behavior_counts(new_events, ITEM)
    buyer_counts = new_buyers.groupBy(*ITEM).agg(F.count("*").alias("buyer_count"))
    totals = sum_counts_by_group(
        distinct_keys(counts, ITEM), counts, buyer_counts, *stored_counts
    )
    return totals.withColumn("buyers", F.col("buyer_count")).select(
        *ITEM,
        *COUNT_COLUMNS,
        feature.buy_rate(),
        feature.buyer_count_or_sentinel(DEFAULT_FEATURES),
        "buyer_count",
    )
