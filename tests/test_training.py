"""Tests for model training: fit quality, IDs and least-squares steps against a NumPy reference."""

import dataclasses
import itertools
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest
from cartcast.operators import refinement
from cartcast.operators.affinity import affinity, user_category_affinity
from cartcast.plans import training
from cartcast.settings import DEFAULT_ALS, AlsSettings
from cartcast.sources.models import load_factor_model, save_factor_model
from cartcast.sources.results import read_result
from cartcast.sources.shop import Shop
from tests.support import assert_same_rows, with_scan_counter, collect_sorted_rows

IMPLICIT_ALS = dataclasses.replace(DEFAULT_ALS, implicit=True)


def collect_vectors(df, *columns):
    return {
        key: np.array(features) for key, features in collect_sorted_rows(df, *columns)
    }


def rmse(ratings, user_factors, product_factors):
    errors = [
        user_factors[user] @ product_factors[product] - rating
        for user, product, rating in ratings
    ]
    return np.sqrt(np.mean(np.square(errors)))


def normalized_rmse(ratings, user_factors, product_factors):
    """Return the RMSE divided by the standard deviation of the ratings."""
    return rmse(ratings, user_factors, product_factors) / np.std(
        [rating for *_, rating in ratings]
    )


def solve_ridge_factors(ratings, fixed_factors):
    """Fit a ridge regression per ID in the first ratings column using augmented least squares."""
    rows_by_id = defaultdict(list)
    for entity_id, fixed_id, rating in ratings:
        if fixed_id in fixed_factors:
            rows_by_id[entity_id].append([*fixed_factors[fixed_id], rating])
    fitted_factors = {}
    for entity_id, rows in rows_by_id.items():
        penalty = np.sqrt(0.01 * len(rows)) * np.eye(10, 11)
        augmented = np.vstack([rows, penalty])
        fitted_factors[entity_id] = np.linalg.lstsq(
            augmented[:, :10], augmented[:, 10], rcond=None
        )[0]
    return fitted_factors


@pytest.mark.parametrize(
    ("query", "product"),
    [(training.train_category_model, "category"), (training.train_item_model, "item")],
)
def test_saved_model_fits_training_ratings(spark, shop, query, product):
    ratings = collect_sorted_rows(affinity(shop.log, ["user_id", f"{product}_id"]))
    model_df = query(spark, shop.folder)
    factor_dfs = [model_df.filter(model_df.side == side) for side in ("user", product)]
    for position, factor_df in enumerate(factor_dfs):
        assert dict(collect_sorted_rows(factor_df, "id", "ratings")) == Counter(
            row[position] for row in ratings
        )
    user_factors, product_factors = (
        collect_vectors(factor_df, "id", "features") for factor_df in factor_dfs
    )
    assert {
        len(features)
        for features in [*user_factors.values(), *product_factors.values()]
    } == {10}
    assert normalized_rmse(ratings, user_factors, product_factors) <= 0.8


def test_implicit_recommendations_outperform_popularity_baseline(spark, shop):
    interactions = set(collect_sorted_rows(shop.log, "user_id", "category_id"))
    users = {user for user, _ in interactions}
    rows = collect_sorted_rows(
        training.implicit_category_recommendations(spark, shop.folder)
    )
    assert sorted(row[:2] for row in rows) == sorted(
        itertools.product(users, range(1, 11))
    )
    baseline_hits = sum(
        count for _, count in Counter(c for _, c in interactions).most_common(10)
    )
    assert (
        sum((user, category) in interactions for user, _, category, _ in rows)
        > baseline_hits
    )


def test_new_user_fold_in_matches_least_squares_reference(spark, shop):
    user_factors = collect_vectors(shop.category_model.users)
    category_factors = collect_vectors(shop.category_model.products)
    ratings = collect_sorted_rows(user_category_affinity(shop.log))
    ratings = [
        row
        for row in ratings
        if row[0] not in user_factors and row[1] in category_factors
    ]
    rating_counts = Counter(user for user, *_ in ratings)
    expected = [
        (user, position, float(value), rating_counts[user])
        for user, features in solve_ridge_factors(ratings, category_factors).items()
        for position, value in enumerate(features, 1)
    ]
    assert expected
    assert_same_rows(
        collect_sorted_rows(training.fold_in_new_users(spark, shop.folder)),
        expected,
        1e-7,
    )


def run_reference_als(ratings, category_factors, iterations):
    ratings = [row for row in ratings if row[1] in category_factors]
    for _ in range(iterations):
        user_factors = solve_ridge_factors(ratings, category_factors)
        category_factors = category_factors | solve_ridge_factors(
            [(c, user, rating) for user, c, rating in ratings], user_factors
        )
    return ratings, user_factors, category_factors


def test_refinement_matches_ten_reference_als_iterations(spark, shop):
    initial_factors = collect_vectors(shop.category_model.products)
    ratings, user_factors, category_factors = run_reference_als(
        collect_sorted_rows(user_category_affinity(shop.log)), initial_factors, 10
    )
    expected = [
        (u, c, rating, float(user_factors[u] @ category_factors[c]))
        for u, c, rating in ratings
    ]
    assert_same_rows(
        collect_sorted_rows(training.refine_category_model(spark, shop.folder)),
        expected,
        1e-6,
    )


@pytest.mark.parametrize("max_broadcast", [1000, 0], ids=["broadcast", "joined"])
def test_broadcast_and_join_refinement_match_reference_als(awkward, max_broadcast):
    ratings_df = user_category_affinity(awkward.log)
    initial_model = awkward.category_model
    settings = AlsSettings(iterations=2)
    model = refinement.refine_category_model(
        ratings_df, initial_model, settings, max_broadcast
    )
    _, user_factors, category_factors = run_reference_als(
        collect_sorted_rows(ratings_df), collect_vectors(initial_model.products), 2
    )
    for actual, expected in (
        (collect_vectors(model.users), user_factors),
        (collect_vectors(model.products), category_factors),
    ):
        assert actual.keys() == expected.keys()
        for key, features in expected.items():
            np.testing.assert_allclose(actual[key], features, atol=1e-7)


def test_recommending_after_training_does_not_rescan_log(spark, example):
    log_df, get_scan_count = with_scan_counter(example.log)
    with mock.patch.object(Shop, "log", log_df):
        training.train_and_recommend_items(spark, example.folder).collect()
    assert get_scan_count() == 2
