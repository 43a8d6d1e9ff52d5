"""Incremental refresh jobs that apply deliveries to stored tables.

Each job reads the log only on its first run, to initialize its table. A fingerprint of each applied
delivery is committed with the rows, so reprocessing a delivery is idempotent. If a delivery has
grown since it was applied, only its new rows are added. Pending deliveries are processed in a
single pass, with the same result as applying them sequentially.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.decay import squared_weight
from cartcast.jobs.deliveries import Backlog, applied_deliveries
from cartcast.operators import merges
from cartcast.operators.activity import (
    BOUNDARY_DAY_COLUMNS,
    SLOT_COLUMNS,
    activity_summary,
)
from cartcast.operators.carts import cart_history, merged_candidates
from cartcast.operators.events import (
    rebalance_by_date,
    dedupe_and_partition_by_date,
    observed_dates,
    filter_on_days,
    append_deliveries,
)
from cartcast.operators.features import user_feature_columns
from cartcast.operators.joins import (
    anti_join,
    repartition_for_aggregation,
    materialize_for_size_estimate,
)
from cartcast.operators.windows import select_window_starts
from cartcast.schema import EVENT, PAIR, USER
from cartcast.settings import DECAY_TIERS, TARGET_DAY, DecayTiers, FeatureOptions
from cartcast.sources.results import read_result, write_result
from cartcast.sources.tables import Table

ONE_DAY = timedelta(days=1)


def merge_deliveries(log: DataFrame, deliveries: DataFrame, output: str) -> Table:
    """Merge deliveries into the deduplicated `events` table.

    Late-arriving events are written to their own `event_date` partition. `first_delivery` is the
    first delivery that contained an event, or null for events from the log. `merge_no` numbers the
    runs that added events, starting at 1.
    """
    lineage_columns = {"first_delivery": _null_delivery(), "merge_no": F.lit(0)}
    initial_events = dedupe_and_partition_by_date(log).withColumns(lineage_columns)
    events = Table.seeded(
        f"{output}/events", initial_events, partition_by=["event_date"], merges=0
    )
    if backlog := Backlog.of(events, deliveries):
        merge_no = events.properties["merges"] + 1
        by_event = repartition_for_aggregation(backlog.rows, EVENT).groupBy(*EVENT)
        deduplicated = by_event.agg(F.min("delivery_no").alias("first_delivery"))
        new_events = anti_join(
            deduplicated, filter_on_days(events.read(), backlog.days), EVENT
        )
        new_events = rebalance_by_date(new_events).withColumn(
            "merge_no", F.lit(merge_no)
        )
        events.append(new_events, deliveries=backlog.applied_after, merges=merge_no)
    return events


def refresh_affinity(
    log: DataFrame, deliveries: DataFrame, output: str, tiers: DecayTiers = DECAY_TIERS
) -> DataFrame:
    """Apply deliveries to the `affinity` table and return the current affinities.

    Squared weights are additive, so each delivery is appended as increments, at a cost that depends
    only on its own rows; `read_affinity` sums them. The log has no unique key, so a delivered row
    that duplicates an earlier one is counted again. A resubmitted delivery must still contain all
    of its previous rows.
    """

    def compute_increments(df: DataFrame) -> DataFrame:
        by_delivery = df.groupBy(*PAIR, "delivery_no")
        return by_delivery.agg(F.sum(squared_weight(tiers)).alias("squared_weight"))

    initial_weights = compute_increments(
        log.withColumn("delivery_no", _null_delivery())
    )
    decay = {str(day): rate for day, rate in tiers}
    table = Table.seeded(f"{output}/affinity", initial_weights, decay=decay)
    if table.properties["decay"] != decay:
        raise ValueError(
            f"{table.path} was built with other decay rates; build a new table"
        )
    if backlog := Backlog.of(table, deliveries):
        increments = compute_increments(backlog.rows)
        if backlog.changed:
            stored = table.read().filter(F.col("delivery_no").isin(backlog.changed))
            increments = merges.remaining_increments(increments, stored)
        table.append(increments, deliveries=backlog.applied_after)
    return read_affinity(table)


def read_affinity(table: Table) -> DataFrame:
    """Return each pair's `affinity` and `last_delivery` from the `refresh_affinity` table."""
    return (
        table.read()
        .groupBy(*PAIR)
        .agg(
            F.sqrt(F.sum("squared_weight")).alias("affinity"),
            F.max("delivery_no").alias("last_delivery"),
        )
    )


def refresh_user_features(
    log: DataFrame, deliveries: DataFrame, output: str, day: date = TARGET_DAY
) -> DataFrame:
    """Refresh the `user_features` table as of `day` and return it.

    A new table is initialized from the log as of the previous day. Alongside the features, it
    stores each user's activity summary, which is updated incrementally from the new rows in
    `events`. A refresh writes once: a same-day run upserts the affected users, and a run for a new
    day overwrites all users to update their recency.
    """

    def with_features(summaries: DataFrame, as_of: date) -> DataFrame:
        features = user_feature_columns(FeatureOptions(as_of))
        return summaries.select(*USER, *features, *SLOT_COLUMNS, *BOUNDARY_DAY_COLUMNS)

    events_table = merge_deliveries(log, deliveries, output)
    events = events_table.read()
    latest_merge_no = events_table.properties["merges"]
    initial = with_features(
        activity_summary(events.filter("merge_no = 0"), USER), day - ONE_DAY
    )
    path = f"{output}/user_features"
    table = Table.seeded(path, initial, key=USER, as_of=str(day - ONE_DAY), merges=0)
    has_new_day = table.properties["as_of"] != str(day)

    if has_new_day or table.properties["merges"] < latest_merge_no:
        is_processed = F.col("merge_no") <= table.properties["merges"]
        new_events = materialize_for_size_estimate(
            events.filter(~is_processed), "new-events"
        )
        old_events = filter_on_days(
            events.filter(is_processed), observed_dates(new_events)
        )
        increments = merges.user_summary_increments(new_events, old_events)
        stored = table.read() if has_new_day else table.lookup(new_events)
        write = table.replace if has_new_day else table.upsert
        updated = with_features(merges.add_user_summaries(stored, increments), day)
        write(updated, as_of=str(day), merges=latest_merge_no)
    return table.read().drop(*SLOT_COLUMNS, *BOUNDARY_DAY_COLUMNS)


def refresh_purchase_prediction(
    log: DataFrame,
    deliveries: DataFrame,
    catalog: DataFrame,
    output: str,
    day: date = TARGET_DAY + ONE_DAY,
) -> DataFrame:
    """Move the table `current_prediction` to `day`; write and return `prediction_changes`.

    A new table holds what the log alone predicts for the day before. Only added and removed pairs
    are written to it. Late rows can shift the window starts, so the rule is applied to all pairs
    again. It reads them from `cart_history`, which keeps the little of the log that it needs.
    """
    spark = log.sparkSession
    changes_path = f"{output}/prediction_changes"
    history = Table.ensure(spark, f"{output}/cart_history", log.select(*EVENT).schema)
    table = Table.ensure(
        spark, f"{output}/current_prediction", log.select(*PAIR).schema, key=PAIR
    )

    def predict(target_day: date) -> DataFrame:
        window_starts = select_window_starts(
            map(date.fromisoformat, history.properties["dates"])
        )
        return merged_candidates(history.read(), catalog, window_starts, target_day)

    if table.is_new():
        history.replace(
            cart_history(log, day - ONE_DAY), dates=list(map(str, observed_dates(log)))
        )
        table.replace(predict(day - ONE_DAY), day=str(day - ONE_DAY))
    current_day = date.fromisoformat(table.properties["day"])
    if day < current_day:
        raise ValueError(
            f"the prediction is already for {current_day} and can't move back"
        )

    if backlog := Backlog.of(history, deliveries):
        history.replace(
            cart_history(append_deliveries(history.read(), backlog.rows), current_day),
            dates=sorted({*history.properties["dates"], *map(str, backlog.days)}),
            deliveries=backlog.applied_after,
        )
    if day > current_day or applied_deliveries(table) != applied_deliveries(history):
        changes = write_result(
            merges.prediction_changes(table.read(), predict(day)), changes_path
        )
        table.upsert(
            changes.filter(F.col("change") != "kept"),
            delete=F.col("change") == "removed",
            day=str(day),
            deliveries=applied_deliveries(history),
        )
    return read_result(spark, changes_path)


def _null_delivery() -> Column:
    return F.lit(None).cast("int")
