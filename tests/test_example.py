"""Test the operators against hand-calculated results for the example shop dataset."""

from datetime import date

import pytest
from cartcast.operators import affinity, backtests, carts, events, recommend, windows
from cartcast.settings import FeatureOptions
from tests.support import assert_same_rows, collect_sorted_rows

RECENCY_COLUMNS = [
    "days_since_first",
    "days_since_last",
    "days_since_first_buy",
    "span_days",
]


def test_item_affinity_decays_and_counts_repeats(example):
    expected = [
        (1, 101, 6.687793),
        (1, 102, 5.0),
        (2, 101, 4.693836),
        (2, 103, 2.7075),
        (2, 104, 3.0),
        (3, 102, 3.0),
        (3, 103, 5.656854),
        (3, 104, 4.0),
        (4, 102, 0.95),
        (4, 103, 0.95),
        (5, 102, 0.95),
    ]
    assert_same_rows(
        collect_sorted_rows(affinity.user_item_affinity(example.log)), expected, 1e-6
    )


def test_duplicating_events_scales_affinity_by_sqrt_two(example):
    baseline = collect_sorted_rows(affinity.user_category_affinity(example.log))
    doubled = collect_sorted_rows(
        affinity.user_category_affinity(example.log.union(example.log).repartition(5))
    )
    assert_same_rows(
        doubled,
        [(user, category, score * 2**0.5) for user, category, score in baseline],
    )


@pytest.mark.parametrize("option", [{"slot": "week"}, {"purchase": "any"}])
def test_rejects_invalid_feature_options(option):
    with pytest.raises(ValueError, match="must be"):
        FeatureOptions(**option)


def test_audience_sizes(example):
    sizes_df = (
        events.behavior_audience(example.log, "item_id").drop("item_id").distinct()
    )
    assert collect_sorted_rows(sizes_df) == [(1, 3), (2, 1), (3, 4), (4, 4)]


def test_windows_start_on_observed_dates_except_the_last(example):
    assert windows.window_starts(example.log) == [
        date(2014, 11, 18),
        date(2014, 12, 10),
    ]
    assert windows.window_starts(example.log, stride=10) == [date(2014, 11, 18)]
    assert windows.window_starts(example.log.filter("user_id = 3")) == []


def test_shorter_window_includes_pair_purchased_before_window_start(example):
    start_dates = windows.window_starts(example.log)
    assert collect_sorted_rows(
        carts.cart_candidates(example.log, example.catalog, start_dates)
    ) == [
        (date(2014, 11, 18), 2, 103),
        (date(2014, 11, 18), 3, 102),
        (date(2014, 12, 10), 2, 101),
        (date(2014, 12, 10), 3, 102),
    ]
    predictions_df = carts.predict_purchases(example.log, example.catalog)
    assert collect_sorted_rows(predictions_df) == [(2, 101), (2, 103), (3, 102)]


def test_backtest_keeps_empty_windows_and_purchases_outside_the_catalog(example):
    rows = sorted(backtests.backtest_cart_rule(example.log, example.catalog).collect())
    assert [row.predicted for row in rows] == [2, 2, 3, 3, 3, 3, 3, 3, 2, 2, 0]
    assert rows[0] == (date(2014, 11, 18), 2, 1, 3, 0.5, 1 / 3)
    assert rows[-1] == (date(2014, 12, 18), 0, 0, 3, None, 0.0)


def test_backtest_can_exclude_holdout_hour(example):
    result_df = backtests.backtest_cart_rule(
        example.log, example.catalog, exclude_holdout_hour=True
    )
    assert [row.predicted for row in sorted(result_df.collect())] == [
        1,
        1,
        2,
        2,
        2,
        2,
        2,
        2,
        1,
        1,
        0,
    ]


def test_top_categories_breaks_ties_by_lowest_id(example):
    top_categories_df = recommend.top_categories(
        example.log, example.category_model, k=2
    )
    assert collect_sorted_rows(top_categories_df, "user_id", "rank", "category_id") == [
        (1, 1, 10),
        (2, 1, 30),
        (2, 2, 20),
        (3, 1, 10),
        (3, 2, 20),
    ]


def test_threshold_is_exclusive_and_lowered_by_negative_mean(example):
    models = (example.category_model, example.item_model)
    recommendations_df = recommend.recommend_items(
        example.log, example.catalog, *models, k=2
    )
    assert collect_sorted_rows(recommendations_df) == [
        (1, 101, 4.0, 2.5),
        (3, 102, -2.0, -3.0),
        (3, 103, -3.5, -3.0),
    ]


@pytest.mark.parametrize(
    ("order", "expected"),
    [
        ("id", [(1, [20]), (2, [20]), (3, [20])]),
        ("score", [(1, [10]), (2, [20]), (3, [10])]),
    ],
)
def test_category_recommendations_are_limited_in_id_or_score_order(
    example, order, expected
):
    recommendations_df = recommend.recommend_categories(
        example.log,
        example.catalog,
        example.category_model,
        limit=1,
        lift=0.1,
        order=order,
    )
    assert collect_sorted_rows(recommendations_df, "user_id", "categories") == expected
