"""Test incremental jobs with partial deliveries, replays and interrupted runs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from cartcast.jobs import refresh
from cartcast.plans import refresh_sql, shared_sql
from cartcast.schema import EVENT, PAIR
from cartcast.sources.tables import Table
from tests.support import (
    assert_matches_sql,
    list_data_files,
    collect_sorted_rows,
    stopping_at,
    written_plans,
)


def merged_events(log, deliveries, output):
    events_df = refresh.merge_deliveries(log, deliveries, output).read()
    return events_df.select(*EVENT, "event_date", "first_delivery")


def fail_on_read(log):
    return log.filter(F.raise_error(F.lit("the log was read again")).isNull())


JOBS = [
    pytest.param(merged_events, refresh_sql.MERGE_BEHAVIOR_DELTA, id="events"),
    pytest.param(refresh.refresh_affinity, refresh_sql.REFRESH_AFFINITY, id="affinity"),
    pytest.param(
        refresh.refresh_user_features, refresh_sql.REFRESH_USER_FEATURES, id="users"
    ),
]


@pytest.mark.parametrize(("job", "sql"), JOBS)
def test_refresh_is_idempotent_and_reads_log_only_on_initial_load(
    awkward, output, job, sql
):
    job(awkward.log, awkward.deliveries.filter("delivery_no = 1"), output)
    job(
        fail_on_read(awkward.log), awkward.deliveries.filter("delivery_no <= 2"), output
    )
    job(
        fail_on_read(awkward.log), awkward.deliveries.filter("delivery_no >= 2"), output
    )
    files_before_replay = list_data_files(output)
    replayed_df = job(fail_on_read(awkward.log), awkward.deliveries, output)
    assert_matches_sql(replayed_df, sql, awkward.folder)
    assert list_data_files(output) == files_before_replay


@pytest.mark.parametrize(("job", "sql"), JOBS)
def test_refresh_applies_remaining_rows_of_partial_delivery(awkward, output, job, sql):
    job(
        awkward.log,
        awkward.deliveries.filter("delivery_no = 1 AND behavior < 3"),
        output,
    )
    assert_matches_sql(
        job(awkward.log, awkward.deliveries, output), sql, awkward.folder
    )


def test_refresh_affinity_rejects_redelivery_with_missing_rows(awkward, output):
    refresh.refresh_affinity(
        awkward.log, awkward.deliveries.filter("behavior < 3"), output
    )
    with pytest.raises(Exception, match="lacks rows that it had"):
        refresh.refresh_affinity(
            awkward.log, awkward.deliveries.filter("behavior >= 3"), output
        )


def test_applying_delivery_does_not_read_stored_affinities(awkward, output):
    refresh.refresh_affinity(
        awkward.log, awkward.deliveries.filter("delivery_no = 1"), output
    )
    with written_plans() as plans:
        refresh.refresh_affinity(awkward.log, awkward.deliveries, output)
    [plan] = plans
    assert plan.count("ReadSchema") == 1 and "squared_weight:double" not in plan


def test_user_features_are_written_once_per_refresh(awkward, output):
    refresh.refresh_user_features(awkward.log, awkward.deliveries, output)
    versions = {file.parent.name for file in list_data_files(f"{output}/user_features")}
    assert versions == {"version=1", "version=2"}


def test_refresh_affinity_applies_out_of_order_deliveries(awkward, output):
    refresh.refresh_affinity(
        awkward.log, awkward.deliveries.filter("delivery_no = 4"), output
    )
    affinity_df = refresh.refresh_affinity(awkward.log, awkward.deliveries, output)
    assert_matches_sql(affinity_df, refresh_sql.REFRESH_AFFINITY, awkward.folder)


def test_refresh_affinity_rejects_changed_decay_rates(example, output):
    refresh.refresh_affinity(example.log, example.deliveries, output)
    with pytest.raises(ValueError, match="other decay rates"):
        refresh.refresh_affinity(example.log, example.deliveries, output, tiers=())


def test_late_events_are_partitioned_by_event_date(awkward, output):
    refresh.merge_deliveries(awkward.log, awkward.deliveries, output)
    assert list_data_files(f"{output}/events/version=2/event_date=2014-11-10")


def test_refresh_user_features_recovers_from_failure_between_table_writes(
    awkward, output
):
    with stopping_at(Table, "replace", call=3):
        refresh.refresh_user_features(awkward.log, awkward.deliveries, output)
    features_df = refresh.refresh_user_features(awkward.log, awkward.deliveries, output)
    assert_matches_sql(features_df, refresh_sql.REFRESH_USER_FEATURES, awkward.folder)


def test_stored_prediction_is_updated_idempotently_after_failed_upsert(
    spark, awkward, output
):
    def refresh_prediction():
        return refresh.refresh_purchase_prediction(
            awkward.log, awkward.deliveries, awkward.catalog, output
        )

    with stopping_at(Table, "upsert"):
        refresh_prediction()
    for _ in range(2):
        changes_df = refresh_prediction()
        assert_matches_sql(
            changes_df, refresh_sql.REFRESH_PURCHASE_PREDICTION, awkward.folder
        )
        stored_df = Table(spark, f"{output}/current_prediction").read()
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(
            changes_df.filter("change <> 'removed'"), *PAIR
        )
    assert set(collect_sorted_rows(changes_df, "change")) == {
        ("added",),
        ("kept",),
        ("removed",),
    }


def test_prediction_date_advances_without_rereading_log_or_old_deliveries(
    spark, awkward, output
):
    def refresh_prediction(log, deliveries, target_day):
        deliveries_df = awkward.deliveries.filter(deliveries)
        refresh.refresh_purchase_prediction(
            log, deliveries_df, awkward.catalog, output, target_day
        )

    refresh_prediction(awkward.log, "delivery_no = 1", date(2014, 12, 10))
    refresh_prediction(fail_on_read(awkward.log), "delivery_no > 1", date(2014, 12, 17))
    refresh_prediction(fail_on_read(awkward.log), "false", date(2014, 12, 20))
    expected_sql = (
        f"FROM {shared_sql.prediction(shared_sql.LOG_AND_DELIVERIES, '2014-12-20')}"
    )
    stored_df = Table(spark, f"{output}/current_prediction").read()
    assert_matches_sql(stored_df, expected_sql, awkward.folder)
    with pytest.raises(ValueError, match="move back"):
        refresh_prediction(awkward.log, "false", date(2014, 12, 19))
