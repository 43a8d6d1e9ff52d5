"""Write streaming micro-batches to tables with exactly-once semantics.

Spark replays the last micro-batch after a restart. The batch ID is committed to each table
atomically with the data, so tables that have already committed the batch are skipped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartcast.session import cached, configured
from cartcast.sources.tables import Table

# Without a watermark, state grows with the number of keys, so store it on disk, not on the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and its target table."""

    query: StreamingQuery
    table: Table

    def wait(self) -> DataFrame:
        """Block until the query terminates and return the target table's rows."""
        self.query.awaitTermination()
        return self.table.read()


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    table: Table,
    interval: str | None,
    *,
    read_once: bool = False,
) -> RunningStream:
    """Start an update-mode streaming query that calls `handler` on each new micro-batch.

    Args:
        stream_df: The streaming DataFrame. For an aggregation, batches hold only updated groups.
        handler: Called with a batch and its ID. Its last write must be to `table`, with that
            `batch_id`.
        table: The target table. The checkpoint is stored in its directory to keep the two in sync.
        interval: A trigger interval such as "1 minute" runs the query until it is stopped. `None`
            processes the available data and then terminates.
        read_once: Cache and fully evaluate each batch first. Aggregation state is committed by a
            full read of the batch, which a handler that joins the batch may do twice or, if one
            side of the join is empty, not at all.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_replay(table, batch_id):
            _force_evaluation(batch_df)
        elif read_once:
            with cached(batch_df):
                _force_evaluation(batch_df)
                handler(batch_df, batch_id)
        else:
            handler(batch_df, batch_id)

    spark = stream_df.sparkSession
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    missing_conf = {
        key: value
        for key, value in STATE_DEFAULTS.items()
        if not spark.conf.get(key, None)
    }
    with configured(spark, missing_conf):
        return RunningStream(
            writer.start(checkpointLocation=f"{table.path}/_checkpoint"), table
        )


def upsert_groups(
    aggregate_df: DataFrame, key: Sequence[str], path: str, interval: str | None
) -> RunningStream:
    """Write a streaming aggregation to a table by upserting each batch's updated groups."""
    table = Table.ensure(aggregate_df.sparkSession, path, aggregate_df.schema, key=key)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.upsert(updates_df, batch_id=batch_id)

    return start_foreach_batch(aggregate_df, upsert_batch, table, interval)


def append_once(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently, skipping it if an earlier attempt already committed it."""
    if not is_replay(table, batch_id):
        table.append(df, batch_id=batch_id)


def is_replay(table: Table, batch_id: int) -> bool:
    """Return whether the micro-batch has already been committed to the table."""
    return batch_id <= table.properties.get("batch_id", -1)


def _force_evaluation(batch_df: DataFrame) -> None:
    batch_df.write.format("noop").mode("append").save()
