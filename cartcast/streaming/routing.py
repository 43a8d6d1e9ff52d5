"""Streaming jobs that quarantine invalid lines and deduplicate incoming events."""

from pyspark.sql import DataFrame

from cartcast.operators.candidates import concat_results
from cartcast.operators.events import (
    rebalance_by_date,
    dedupe_events,
    observed_dates,
    filter_on_days,
    with_event_date,
)
from cartcast.operators.joins import anti_join
from cartcast.schema import EVENT
from cartcast.sources.lines import (
    BEHAVIOR_LINES,
    get_rejected_lines,
    get_valid_rows,
    parse_lines,
)
from cartcast.sources.tables import Table
from cartcast.streaming.runner import RunningStream, append_once, start_foreach_batch

DATE_PARTITION_COLUMNS = ["event_date"]


def load_behavior_lines(
    lines: DataFrame, output: str, interval: str | None = None
) -> RunningStream:
    """Append valid lines to the date-partitioned `log` table and the rest to `log_quarantine`."""
    spark = lines.sparkSession
    parsed_df = parse_lines(lines, BEHAVIOR_LINES)
    schema = with_event_date(get_valid_rows(parsed_df)).schema
    log_table = Table.ensure(
        spark, f"{output}/log", schema, partition_by=DATE_PARTITION_COLUMNS
    )
    quarantine_table = Table.ensure(
        spark, f"{output}/log_quarantine", get_rejected_lines(parsed_df).schema
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_once(quarantine_table, get_rejected_lines(batch_df), batch_id)
        append_once(log_table, rebalance_by_date(get_valid_rows(batch_df)), batch_id)

    return start_foreach_batch(parsed_df, load_batch, log_table, interval)


def event_table(rows: DataFrame, path: str) -> Table:
    """Get or create a date-partitioned table for the distinct events in `rows`."""
    schema = with_event_date(rows.select(*EVENT)).schema
    return Table.ensure(
        rows.sparkSession, path, schema, partition_by=DATE_PARTITION_COLUMNS
    )


def append_new_events(
    table: Table, batch_df: DataFrame, batch_id: int, *existing_logs: DataFrame
) -> None:
    """Append the batch's distinct events that are not in `table` or any of `existing_logs`.

    Duplicates can arrive arbitrarily late, so streaming state would have to retain every event
    indefinitely. Instead, each batch is deduplicated against the table, reading only the date
    partitions that occur in the batch.
    """
    batch_dates = observed_dates(batch_df)
    existing_df = concat_results(
        *(
            filter_on_days(log, batch_dates).select(*EVENT)
            for log in (table.read(), *existing_logs)
        )
    )
    new_df = anti_join(dedupe_events(batch_df), existing_df, EVENT)
    append_once(table, rebalance_by_date(new_df), batch_id)


def pass_on_new_events(
    rows: DataFrame, log: DataFrame, output: str, interval: str | None = None
) -> RunningStream:
    """Append events not already seen in the stream or in `log` to the `new_events` table."""
    table = event_table(rows, f"{output}/new_events")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_events(table, batch_df, batch_id, log)

    return start_foreach_batch(rows.select(*EVENT), append_batch, table, interval)
