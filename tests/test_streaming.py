"""Tests for streaming jobs with out-of-order input, restarts, failures and batch replays."""

import random
from collections import Counter
from pathlib import Path

import pytest

from cartcast.plans import streams_sql as expected
from cartcast.schema import BEHAVIOR_LOG, DELIVERIES, TEXT_LINES
from cartcast.session import configured
from cartcast.sources.readers import read_stream
from cartcast.sources.tables import MAX_APPENDS, Table
from cartcast.streaming import aggregates, carts, lateness, routing, scoring
from cartcast.streaming.runner import append_once, start_foreach_batch
from tests.shops import SCHEMAS, generate_skewed_tables, write_rows
from tests.support import (
    assert_matches_sql,
    hour,
    collect_sorted_rows,
    run_duckdb_query,
    stopping_at,
)


class Inbox:
    """A Parquet streaming source backed by a directory that tests add files to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def deliver(self, rows):
        staging_path = self.folder / "_draft"
        write_rows(staging_path, rows, self.schema)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")


def simulate_crash_before_commit(table):
    """Delete the latest checkpoint commit to simulate a crash just after the table writes."""
    commits_dir = Path(table.path) / "_checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def make_job_case(job, sql, table="behavior_log", at_rest=(), tables_written=1):
    return pytest.param(job, sql, table, at_rest, tables_written, id=job.__name__)


@pytest.mark.parametrize(
    ("job", "sql", "table", "at_rest", "tables_written"),
    [
        make_job_case(
            routing.load_behavior_lines,
            expected.STREAM_BEHAVIOR_FILES,
            "behavior_lines",
            [],
            2,
        ),
        make_job_case(
            routing.pass_on_new_events,
            expected.STREAM_DEDUPE_EVENTS,
            "behavior_delta",
            ["log"],
        ),
        make_job_case(
            lateness.divert_late_rows,
            expected.STREAM_LATE_ROWS,
            "behavior_delta",
            [],
            3,
        ),
        make_job_case(
            aggregates.maintain_category_affinity, expected.STREAM_CATEGORY_AFFINITY
        ),
        make_job_case(
            aggregates.maintain_weekly_category_counts,
            expected.STREAM_WEEKLY_CATEGORY_COUNTS,
        ),
        make_job_case(
            aggregates.maintain_item_features,
            expected.STREAM_ITEM_FEATURES,
            tables_written=3,
        ),
        make_job_case(
            carts.maintain_open_carts, expected.STREAM_OPEN_CARTS, at_rest=["catalog"]
        ),
        make_job_case(
            carts.follow_carts, expected.STREAM_CART_OUTCOMES, tables_written=2
        ),
        make_job_case(
            scoring.score_actions,
            expected.STREAM_SCORE_ACTIONS,
            "behavior_delta",
            at_rest=["log", "catalog", "item_model"],
        ),
    ],
)
def test_output_is_independent_of_order_batching_and_restarts(
    spark, awkward, tmp_path, output, job, sql, table, at_rest, tables_written
):
    rows = generate_skewed_tables()[table]
    random.Random(3).shuffle(rows)
    if job is lateness.divert_late_rows:
        rows.sort(key=lambda row: row[-1])
    batch_size = len(rows) // 3
    source = Inbox(spark, tmp_path / "inbox", SCHEMAS[table])

    def run_job():
        running_job = job(
            source.stream, *(getattr(awkward, name) for name in at_rest), output
        )
        running_job.wait()
        return running_job.table

    source.deliver(rows[:batch_size])
    simulate_crash_before_commit(run_job())
    source.deliver(rows[batch_size : 2 * batch_size])
    run_job()
    source.deliver(rows[2 * batch_size :])
    with stopping_at(Table, "_commit", call=tables_written):
        run_job()

    columns = [name for name, *_ in run_duckdb_query(f"DESCRIBE {sql}", awkward.folder)]
    assert_matches_sql(run_job().read().select(*columns), sql, awkward.folder)


def test_cart_transitions_from_pending_to_abandoned_to_converted(
    spark, tmp_path, output
):
    source = Inbox(spark, tmp_path / "inbox", BEHAVIOR_LOG)
    running_job = carts.follow_carts(source.stream, output, interval="0 seconds")

    def process_event(user_id, behavior, event_time):
        source.deliver([(user_id, 5, behavior, None, 1, hour(event_time))])
        running_job.query.processAllAvailable()
        return collect_sorted_rows(running_job.table.read(), "buy_time", "outcome")

    try:
        assert process_event(1, 3, "12-01 10") == [(None, "pending")]
        assert process_event(2, 1, "12-02 10") == [(None, "pending")]
        assert process_event(2, 1, "12-02 11") == [(None, "abandoned")]
        assert process_event(1, 4, "12-02 10") == [(hour("12-02 10"), "converted")]
    finally:
        running_job.query.stop()


def test_late_rows_are_routed_to_separate_table(spark, tmp_path, output):
    source = Inbox(spark, tmp_path / "inbox", DELIVERIES)
    events = [("12-10 05", 1), ("11-20 00", 1), ("12-09 05", 3), ("12-09 04", 3)]
    source.deliver(
        [
            (1, 1, 1, None, 1, hour(event_time), delivery_no)
            for event_time, delivery_no in events
        ]
    )
    lateness.divert_late_rows(source.stream, output).wait()
    assert collect_sorted_rows(Table(spark, f"{output}/late").read(), "event_time") == [
        (hour("12-09 04"),)
    ]
    assert Table(spark, f"{output}/on_time").read().count() == 3

    source.deliver([(1, 1, 1, None, 1, hour("12-11 00"), 2)])
    with pytest.raises(ValueError, match="move the cutoff of routed delivery 3"):
        lateness.divert_late_rows(source.stream, output).wait()


def test_out_of_order_backlog_is_routed_in_delivery_order(
    spark, awkward, tmp_path, output
):
    source = Inbox(spark, tmp_path / "inbox", DELIVERIES)
    rows = sorted(generate_skewed_tables()["behavior_delta"], key=lambda row: -row[-1])
    for start in range(0, len(rows), 60):
        source.deliver(rows[start : start + 60])
    per_file_stream = read_stream(
        spark, str(source.folder), DELIVERIES, bytes_per_batch=1
    )
    running_job = lateness.divert_late_rows(
        per_file_stream, output, interval="0 seconds"
    )
    try:
        assert Table(spark, f"{output}/arrivals").properties["batch_id"] == 3
        assert_matches_sql(
            running_job.table.read(), expected.STREAM_LATE_ROWS, awkward.folder
        )
        source.deliver([(1, 1, 1, None, 1, hour("11-01 00"), 9)])
        running_job.query.processAllAvailable()
        assert (9, 0, 1) in collect_sorted_rows(
            running_job.table.read(), "delivery_no", "on_time", "late"
        )
    finally:
        running_job.query.stop()


def test_long_running_stream_keeps_live_version_count_bounded(spark, tmp_path, output):
    source = Inbox(spark, tmp_path / "inbox", TEXT_LINES)
    for line_no in range(50):
        source.deliver([("file", line_no, "line")])
    table = Table.ensure(spark, output, TEXT_LINES)
    live_version_counts = []

    def append_batch(batch_df, batch_id):
        append_once(table, batch_df, batch_id)
        live_version_counts.append(
            len({Path(file).parent for file in table.read().inputFiles()})
        )

    per_file_stream = read_stream(
        spark, str(source.folder), TEXT_LINES, bytes_per_batch=1
    )
    result_df = start_foreach_batch(per_file_stream, append_batch, table, None).wait()
    assert len(live_version_counts) == 50 and max(live_version_counts) < MAX_APPENDS
    assert sorted(collect_sorted_rows(result_df, "line_no")) == [
        (line_no,) for line_no in range(50)
    ]


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, tmp_path, output):
    source = Inbox(spark, tmp_path / "inbox", TEXT_LINES)
    for file in "abcd":
        lines = [
            f"{n * 7919},{n},1,,3,2014-12-{12 if n else 11} 10" for n in range(3000)
        ]
        source.deliver([(file, line_no, line) for line_no, line in enumerate(lines, 1)])
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"}):
        log_df = routing.load_behavior_lines(source.stream, output).wait()
    files_per_partition = Counter(
        Path(file).parent.name for file in log_df.inputFiles()
    )
    assert files_per_partition["event_date=2014-12-12"] > 1
    assert log_df.count() == 12_000
