"""Streaming jobs that track open carts and cart outcomes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartcast.functions.behaviors import is_behavior, behavior_event_time
from cartcast.operators.candidates import restrict_to_catalog
from cartcast.operators.carts import is_in_cart, last_cart_and_purchase
from cartcast.operators.events import distinct_keys
from cartcast.operators.joins import fits_broadcast
from cartcast.schema import BUY, CART, ITEM, PAIR
from cartcast.sources.tables import Table
from cartcast.streaming.runner import RunningStream, is_replay, start_foreach_batch

OUTCOME_SCHEMA = (
    "user_id bigint, item_id bigint, cart_time timestamp_ntz, "
    "buy_time timestamp_ntz, outcome string"
)


def maintain_open_carts(
    rows: DataFrame, catalog: DataFrame, output: str, interval: str | None = None
) -> RunningStream:
    """Maintain `open_carts`: catalog user-item pairs with no purchase since the last add-to-cart.

    Purchased pairs stay in the streaming state, so a late-arriving cart event doesn't reopen them.
    """
    catalog_items = distinct_keys(catalog, ITEM)
    if fits_broadcast(catalog_items):
        # This prefilter only reduces state size. Large catalogs are joined after aggregation.
        rows = rows.join(F.broadcast(catalog_items), ITEM, "left_semi")
    latest_times = last_cart_and_purchase(rows)
    table = Table.ensure(
        rows.sparkSession, f"{output}/open_carts", latest_times.schema, key=PAIR
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        catalog_pairs = restrict_to_catalog(batch_df, catalog)
        table.upsert(catalog_pairs, delete=~is_in_cart(), batch_id=batch_id)

    return start_foreach_batch(
        latest_times, process_batch, table, interval, read_once=True
    )


def follow_carts(
    rows: DataFrame,
    output: str,
    interval: str | None = None,
    patience: timedelta = timedelta(hours=24),
) -> RunningStream:
    """Maintain the `outcome` of each distinct add-to-cart event in the `cart_outcomes` table.

    A cart is "converted" if purchased within the `patience` timeout, "abandoned" once the stream's
    maximum event time passes that deadline, and "pending" until then. A late-arriving purchase
    corrects the outcome.

    Each micro-batch reads only `watched_carts`: the pending carts and the previous batch's updates.
    """
    schema = StructType.fromDDL(OUTCOME_SCHEMA)
    key = [*PAIR, "cart_time"]
    outcomes_table = Table.ensure(
        rows.sparkSession, f"{output}/cart_outcomes", schema, key=key
    )
    state_schema = StructType.fromDDL(f"{OUTCOME_SCHEMA}, is_news boolean")
    state_table = Table.ensure(
        rows.sparkSession, f"{output}/watched_carts", state_schema
    )
    deadline = F.col("cart_time") + F.lit(patience)

    # State per pair is its distinct cart and purchase hours, so it is bounded by the date range.
    # Other rows only advance event time and are pre-aggregated under a null key before the shuffle.
    group_keys = [F.when(is_behavior(CART, BUY), F.col(key)).alias(key) for key in PAIR]
    histories = rows.groupBy(*group_keys).agg(
        F.collect_set(behavior_event_time(CART)).alias("cart_times"),
        F.collect_set(behavior_event_time(BUY)).alias("buy_times"),
        F.max("event_time").alias("latest"),
    )

    def update_cart_state(batch_df: DataFrame, batch_id: int) -> None:
        batch_max_time = batch_df.agg(F.max("latest").cast("string")).first()[0]
        max_event_time = max(
            filter(None, [batch_max_time, state_table.properties.get("clock")]),
            default=None,
        )
        is_expired = deadline < F.lit(max_event_time).cast("timestamp_ntz")

        conversion_times = F.filter(
            "buy_times", lambda time: time.between(F.col("cart_time"), deadline)
        )
        updated_carts = batch_df.withColumn(
            "cart_time", F.explode("cart_times")
        ).select(
            *key,
            F.array_min(conversion_times).alias("buy_time"),
            F.lit(True).alias("is_news"),
        )
        pending_carts = (
            state_table.read()
            .filter("outcome = 'pending'")
            .join(batch_df, PAIR, "left_anti")
        )
        carts = updated_carts.union(pending_carts.select(*key, "buy_time", is_expired))
        outcome = (
            F.when(F.isnotnull("buy_time"), "converted")
            .when(is_expired, "abandoned")
            .otherwise("pending")
        )
        state_table.replace(
            carts.withColumn("outcome", outcome),
            batch_id=batch_id,
            clock=max_event_time,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_replay(state_table, batch_id):
            update_cart_state(batch_df, batch_id)
        outcomes_table.upsert(state_table.read().filter("is_news"), batch_id=batch_id)

    return start_foreach_batch(
        histories, process_batch, outcomes_table, interval, read_once=True
    )
