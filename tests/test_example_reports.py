"""Test reports and backtests on the example dataset against hand-computed results."""

import math
from datetime import date

from cartcast.operators import (
    backtests,
    evaluation,
    examples,
    journeys,
    profiles,
    recommend,
)
from cartcast.operators.events import filter_before, event_boundaries, last_action
from cartcast.plans import carts, scoring
from cartcast.schema import CANDIDATE_LISTS, DELIVERIES, PAIR
from tests.support import assert_same_rows, hour, collect_sorted_rows


def day(month_day):
    return date.fromisoformat(f"2014-{month_day}")


def test_last_action_breaks_timestamp_ties_by_highest_behavior(example):
    assert collect_sorted_rows(last_action(example.log).filter("item_id = 101")) == [
        (1, 101, 4, hour("12-08 00")),
        (2, 101, 3, hour("12-10 08")),
    ]
    november_df = filter_before(example.log, day("12-01")).filter("user_id = 1")
    assert collect_sorted_rows(last_action(november_df)) == [
        (1, 101, 4, hour("11-28 10"))
    ]


def test_event_boundaries_compute_day_offsets_across_months(example):
    assert collect_sorted_rows(event_boundaries(example.log).filter("user_id = 2")) == [
        (2, 101, hour("11-20 12"), hour("12-10 08"), hour("11-20 12"), 2, 22, 2),
        (2, 103, hour("11-18 00"), hour("11-18 00"), None, 0, 0, None),
        (2, 104, hour("12-16 11"), hour("12-16 11"), None, 28, 28, None),
    ]


def test_conversion_funnel_counts_only_steps_after_view(example):
    funnel_df = journeys.conversion_funnel(example.log)
    assert collect_sorted_rows(funnel_df) == [
        (10, 6, 3, 1, 1),
        (20, 3, 1, 0, 0),
        (30, 2, 0, 0, 0),
    ]


def test_cart_to_purchase_delay_reuses_prior_cart_and_ignores_later_cart(example):
    expected = [
        (1, 101, hour("11-28 10"), hour("11-27 09"), 25),
        (1, 101, hour("12-08 00"), hour("11-27 09"), 255),
        (1, 102, hour("12-18 09"), hour("12-17 20"), 13),
        (2, 101, hour("11-20 12"), None, None),
        (3, 103, hour("12-18 15"), None, None),
        (3, 104, hour("12-18 07"), None, None),
    ]
    assert collect_sorted_rows(journeys.cart_to_purchase_delay(example.log)) == expected


def test_catalog_coverage_counts_category_mismatches_only_for_catalog_items(example):
    recategorized_df = example.catalog.selectExpr(
        "item_id", "if(item_id = 103, 40, category_id) category_id"
    )
    assert collect_sorted_rows(
        profiles.catalog_coverage(example.log, recategorized_df)
    ) == [
        (10, 2, 2, 2, 0),
        (20, 1, 1, 0, 1),
        (30, 1, 0, 0, 0),
        (40, 0, 1, 0, 0),
    ]


def test_daily_activity_returns_one_row_per_event_date(example):
    daily_df = profiles.daily_activity(example.log)
    expected = [
        (day("11-18"), 0, 0.9025, 3, 0, 1, 0, 2, 2, 12 * 0.9025**2),
        (day("12-02"), 14, 0.95, 3, 0, 0, 0, 2, 2, 3 * 0.95**2),
        (day("12-18"), 30, 1.0, 0, 0, 1, 4, 2, 3, 73.0),
    ]
    assert_same_rows(
        collect_sorted_rows(daily_df.filter("day_offset IN (0, 14, 30)")), expected
    )
    assert daily_df.count() == 11


def test_window_activity_counts_carts_and_purchases_only(spark, example):
    activity_df = carts.window_activity(spark, example.folder)
    assert collect_sorted_rows(activity_df) == [
        (day("11-18"), 6, 7, 8, 3),
        (day("12-10"), 4, 4, 6, 3),
    ]


def test_precision_recall_deduplicates_and_keeps_lists_without_valid_entries(
    spark, example
):
    rows = [
        (1, 102, "a"),
        (1, 102, "a"),
        (1, 101, "a"),
        (None, 103, "a"),
        (3, None, "A"),
    ]
    candidates_df = spark.createDataFrame(rows, CANDIDATE_LISTS)
    metrics_df = evaluation.precision_recall(
        candidates_df, evaluation.holdout_purchases(example.log)
    )
    assert collect_sorted_rows(metrics_df) == [
        ("A", 0, 0, 3, None, 0.0, 0.0),
        ("a", 2, 1, 3, 0.5, 1 / 3, 0.4),
    ]


def test_longer_lookback_includes_older_carts(example):
    backtest_df = backtests.rolling_cart_backtest(
        example.log, example.catalog, lookbacks=(7, 14)
    )
    assert collect_sorted_rows(backtest_df.filter("hits > 0")) == [
        (day("11-28"), 14, 2, 1, 1, 0.5, 1.0, 2 / 3),
        (day("11-28"), 7, 1, 1, 1, 1.0, 1.0, 1.0),
        (day("12-18"), 14, 2, 1, 2, 0.5, 0.5, 0.5),
        (day("12-18"), 7, 1, 1, 2, 1.0, 0.5, 2 / 3),
    ]
    assert backtest_df.count() == 22


def test_select_cart_windows_breaks_ties_by_latest_window(example):
    assert collect_sorted_rows(
        backtests.select_cart_windows(example.log, example.catalog, steps=4)
    ) == [
        (1, day("12-17"), 1, 1, 3, 0.5),
        (2, day("12-16"), 1, 1, 3, 0.5),
        # A purchase in this window excludes user 2's later cart, so no false positive is added.
        (3, day("11-20"), 1, 1, 3, 0.5),
        (4, day("12-10"), 2, 1, 3, 0.4),
    ]


def test_evaluate_prediction_uses_target_day_catalog_purchases_from_deliveries(
    spark, example
):
    purchases = [
        (2, 101, "19 05"),
        (4, 104, "19 06"),
        (5, 102, "19 23"),
        (3, 102, "20 00"),
    ]
    rows = [
        (user, item, 4, None, 10, hour(f"12-{time}"), 1)
        for user, item, time in purchases
    ]
    deliveries_df = spark.createDataFrame(rows, DELIVERIES)
    assert collect_sorted_rows(
        backtests.evaluate_prediction(example.log, deliveries_df, example.catalog)
    ) == [
        ("2014-11-18", 2, 0, 2, 0.0, 0.0, 0.0),
        ("2014-12-10", 2, 1, 2, 0.5, 0.5, 0.5),
        ("all", 3, 1, 2, 1 / 3, 0.5, 0.4),
    ]


def test_more_categories_and_lower_lift_threshold_increase_predictions(example):
    sources = (example.log, example.catalog, example.category_model, example.item_model)
    sweep_df = evaluation.sweep_recommender_settings(
        *sources, category_counts=(1, 3), lift_percents=(30, 110, 120)
    )
    assert sorted(
        collect_sorted_rows(sweep_df, "k", "lift_percent", "predicted", "hits", "truth")
    ) == [
        (1, 30, 2, 1, 3),
        (1, 110, 1, 0, 3),
        (1, 120, 1, 0, 3),
        (3, 30, 5, 1, 3),
        (3, 110, 2, 0, 3),
        (3, 120, 1, 0, 3),
    ]


def test_cold_start_users_get_bestsellers_from_their_categories(example):
    known_users_df = example.item_model.users
    assert collect_sorted_rows(
        recommend.cold_start_recommendations(
            example.log, example.catalog, known_users_df
        )
    ) == [
        (4, 101, 2, 1),
        (4, 102, 1, 2),
        (4, 103, 1, 3),
        (4, 105, 0, 4),
        (5, 101, 2, 1),
        (5, 102, 1, 2),
    ]


def test_every_known_user_is_scored_for_every_catalog_category(spark, example):
    assert collect_sorted_rows(scoring.score_all_categories(spark, example.folder)) == [
        (1, 10, 2.0, True),
        (1, 20, 1.0, False),
        (2, 10, 1.0, True),
        (2, 20, 2.0, True),
        (3, 10, 3.0, True),
        (3, 20, 3.0, True),
    ]


def test_expand_categories_returns_distinct_items_including_unknown_items(
    spark, example
):
    category_items = [(10, 101), (10, 102), (20, 103), (20, 105)]
    items_by_user = {1: category_items[:2], 2: category_items, 3: category_items}
    expected = [
        (user, *pair) for user, pairs in items_by_user.items() for pair in pairs
    ]
    expanded_df = scoring.expand_categories(spark, example.folder)
    assert (
        collect_sorted_rows(expanded_df, "user_id", "category_id", "item_id")
        == expected
    )


def test_holdout_day_is_used_only_for_labels(example):
    assert collect_sorted_rows(
        examples.holdout_feature_table(example.log, example.catalog)
    ) == [
        (1, 101, 4, 1, 1, 2, 10, 8, 0.25, 9, 0.33, False),
        (1, 102, 0, 0, 1, 0, 1, 8, 0.25, 3, 0.0, True),
        (2, 101, 0, 0, 1, 1, 8, 4, 0.25, 9, 0.33, False),
        (2, 103, 0, 0, 1, 0, 30, 4, 0.25, 2, 0.0, False),
        (4, 102, 1, 0, 0, 0, 16, 2, 0.0, 3, 0.0, False),
        (4, 103, 1, 0, 0, 0, 16, 2, 0.0, 2, 0.0, False),
        (5, 102, 1, 0, 0, 0, 16, 1, 0.0, 3, 0.0, False),
    ]


def test_wide_feature_table_joins_features_from_all_grains(example):
    wide_df = examples.wide_feature_table(
        example.log, example.category_model, example.item_model
    )
    feature_cols = ["category_id", "cross_cart", "user_n_buy", "item_n_view"]
    score_cols = ["item_affinity", "category_affinity", "category_score", "item_score"]
    expected = [
        (1, 102, 10, 2.0, 3, 2, 5.0, math.hypot(5, 6.687793), 2.0, 1.0),
        (3, 102, 10, 1.0, 2, 2, 3.0, 3.0, 3.0, -2.0),
        (4, 102, 10, -1.0, 0, 2, 0.95, 0.95, None, None),
        (5, 102, 10, -1.0, 0, 2, 0.95, 0.95, None, None),
    ]
    actual = collect_sorted_rows(
        wide_df.filter("item_id = 102"), *PAIR, *feature_cols, *score_cols
    )
    assert_same_rows(actual, expected, 1e-6)
