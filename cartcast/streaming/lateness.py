"""Streaming job that splits delivered rows into on-time and late-arriving data."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartcast.session import run_concurrently
from cartcast.sources.tables import Table
from cartcast.streaming.runner import RunningStream, is_replay, start_foreach_batch

LATENESS_SCHEMA = "delivery_no int, cutoff timestamp_ntz, on_time bigint, late bigint"
DELIVERY_KEY = ["delivery_no"]


def divert_late_rows(
    deliveries: DataFrame,
    output: str,
    interval: str | None = None,
    allowed_delay: timedelta = timedelta(hours=24),
) -> RunningStream:
    """Route delivered rows to the `on_time` or `late` table and record the counts in `lateness`.

    A row is late if it is more than `allowed_delay` behind the max event time of all earlier
    deliveries. Backlog files may contain deliveries in any order, so they are first staged in the
    `arrivals` table in bounded micro-batches. Each delivery is then routed and committed in order.
    This call blocks until the backlog is processed. If `interval` is set, the stream then keeps
    running and routes after every micro-batch. Rows that would change the cutoff of an already
    routed delivery raise an error.
    """
    spark = deliveries.sparkSession
    schema = deliveries.schema
    arrivals_schema = deliveries.withColumn("batch_id", F.lit(0).cast("long")).schema
    report_schema = StructType.fromDDL(LATENESS_SCHEMA)
    router = _LateEventRouter(
        Table.ensure(
            spark, f"{output}/arrivals", arrivals_schema, partition_by=DELIVERY_KEY
        ),
        Table.ensure(spark, f"{output}/on_time", schema),
        Table.ensure(spark, f"{output}/late", schema),
        Table.ensure(spark, f"{output}/lateness", report_schema, key=DELIVERY_KEY),
        allowed_delay,
    )
    backlog_stream = start_foreach_batch(
        deliveries, router.take_in, router.report, None
    )
    backlog_stream.query.awaitTermination()
    router.route()
    if interval is None:
        return backlog_stream

    def ingest_and_route(batch_df: DataFrame, batch_id: int) -> None:
        router.take_in(batch_df, batch_id)
        router.route()

    return start_foreach_batch(deliveries, ingest_and_route, router.report, interval)


@dataclass(frozen=True)
class _LateEventRouter:
    """Stages deliveries and routes their rows by lateness.

    Each table tracks its last committed batch ID per delivery in its `batches` property.
    """

    arrivals: Table
    on_time: Table
    late: Table
    report: Table
    allowed_delay: timedelta

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage a micro-batch and track each delivery's max event time (ISO string) in `latest`."""
        if is_replay(self.arrivals, batch_id):
            return
        max_event_times = self.arrivals.properties.get("latest", {})
        batches = _get_committed_batches(self.arrivals)
        max_times_df = batch_df.groupBy(F.col("delivery_no").cast("string")).agg(
            F.max("event_time")
        )
        for delivery_no, event_time in max_times_df.collect():
            max_event_times[delivery_no] = max(
                max_event_times.get(delivery_no, ""), event_time.isoformat()
            )
            batches[delivery_no] = batch_id
        staged_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        self.arrivals.append(
            staged_df, batch_id=batch_id, latest=max_event_times, batches=batches
        )

    def route(self) -> None:
        """Route the staged rows in ascending delivery order."""
        staged_batches = _get_committed_batches(self.arrivals)
        max_event_times = self.arrivals.properties.get("latest", {})
        routed_batches = _get_committed_batches(self.report)
        high_water_marks = self.report.properties.get("clocks", {})
        high_water_mark = None
        for delivery_no in sorted(staged_batches, key=int):
            if (
                high_water_marks.setdefault(delivery_no, high_water_mark)
                != high_water_mark
            ):
                raise ValueError(
                    f"rows arrived that move the cutoff of routed delivery {delivery_no}"
                )
            if routed_batches.get(delivery_no) != staged_batches[delivery_no]:
                routed_batches[delivery_no] = staged_batches[delivery_no]
                counts_df = self._route_delivery(
                    delivery_no, staged_batches[delivery_no], high_water_mark
                )
                self.report.upsert(
                    counts_df, batches=routed_batches, clocks=high_water_marks
                )
            high_water_mark = max(high_water_mark or "", max_event_times[delivery_no])

    def _route_delivery(
        self, delivery_no: str, last_batch_id: int, high_water_mark: str | None
    ) -> DataFrame:
        """Append a delivery's unwritten rows to `on_time` and `late` and return its report row."""
        cutoff = F.lit(high_water_mark).cast("timestamp_ntz") - F.lit(
            self.allowed_delay
        )
        is_late = (F.col("event_time") < cutoff).eqNullSafe(True)
        delivery_df = self.arrivals.read().filter(
            F.col("delivery_no") == int(delivery_no)
        )

        def append_new_rows(table: Table, condition: Column) -> None:
            batches = _get_committed_batches(table)
            if (committed_batch_id := batches.get(delivery_no, -1)) < last_batch_id:
                new_df = delivery_df.filter(
                    condition & (F.col("batch_id") > committed_batch_id)
                )
                table.append(new_df, batches=batches | {delivery_no: last_batch_id})

        writes = partial(append_new_rows, self.on_time, ~is_late), partial(
            append_new_rows, self.late, is_late
        )
        run_concurrently(delivery_df.sparkSession, *writes)
        return delivery_df.groupBy(*DELIVERY_KEY, cutoff.alias("cutoff")).agg(
            F.count_if(~is_late).alias("on_time"), F.count_if(is_late).alias("late")
        )


def _get_committed_batches(table: Table) -> dict[str, int]:
    return table.properties.get("batches", {})
