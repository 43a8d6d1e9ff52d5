"""Test sketch-based estimates against exact aggregates."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from cartcast.operators import sketches
from cartcast.operators.affinity import user_category_affinity
from cartcast.operators.windows import assign_windows
from tests.support import collect_sorted_rows

START_DATES = [date(2014, 11, 20), date(2014, 12, 5), date(2014, 12, 18)]


@pytest.fixture(params=["sample", "awkward", "crowded"])
def log(spark, request):
    if request.param != "crowded":
        return request.getfixturevalue(request.param).log
    # Use cardinalities well above the range in which the sketches are exact.
    return spark.range(150_000, numPartitions=1).selectExpr(
        "xxhash64(id % 90001) AS user_id",
        "if(id % 3 = 0, 0, id % 700) AS item_id",
        "int(id % 4 + 1) AS behavior",
        "id % 3 AS category_id",
        "timestamp_ntz'2014-11-18 00' + make_dt_interval(0, int(id % 751)) AS event_time",
    )


def is_within_tolerance(estimate, exact, rel_tol, abs_tol):
    return abs(estimate - exact) <= max(rel_tol * exact, abs_tol)


def test_window_audiences_are_within_five_percent(log):
    exact = assign_windows(log, START_DATES).groupBy("window_start", "behavior")
    exact = exact.agg(
        F.count("*"), F.count_distinct("user_id"), F.count_distinct("item_id")
    )
    estimated = sketches.approx_audience_sizes(log, START_DATES)
    for actual, expected in zip(
        collect_sorted_rows(estimated), collect_sorted_rows(exact), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert is_within_tolerance(
            actual[3], expected[3], 0.05, 2
        ) and is_within_tolerance(actual[4], expected[4], 0.05, 2)


def test_item_audiences_are_within_five_percent(log):
    buyer_id = F.when(F.col("behavior") == 4, F.col("user_id"))
    exact = log.groupBy("item_id").agg(
        F.count("*"), *map(F.count_distinct, ["user_id", buyer_id])
    )
    estimated = sketches.approx_item_audiences(log)
    for actual, expected in zip(
        collect_sorted_rows(estimated), collect_sorted_rows(exact), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert is_within_tolerance(actual[2], expected[2], 0.05, 1)
        assert is_within_tolerance(actual[3], expected[3], 0.05, min(1, expected[3]))


def test_estimates_ignore_duplicates_and_row_order(log):
    duplicated_df = log.union(log).repartition(5)
    window_estimator = partial(sketches.approx_audience_sizes, starts=START_DATES)
    for estimator in (sketches.approx_item_audiences, window_estimator):
        assert collect_sorted_rows(
            estimator(duplicated_df).drop("n_rows")
        ) == collect_sorted_rows(estimator(log).drop("n_rows"))


def test_affinity_quantiles_are_observed_values_within_rank_tolerance(log):
    affinity_df = user_category_affinity(log).withColumn(
        "affinity", F.round("affinity", 9)
    )
    values_by_category = defaultdict(list)
    for category, value in collect_sorted_rows(affinity_df, "category_id", "affinity"):
        values_by_category[category].append(value)
    rows = collect_sorted_rows(sketches.approx_affinity_quantiles(affinity_df))
    assert {row[:2] for row in rows} == {
        (category, len(values)) for category, values in values_by_category.items()
    }
    for category, n_users, *quantiles in rows:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(values_by_category[category], quantile) + 1
            max_rank = bisect_right(values_by_category[category], quantile)
            tolerance = 0.005 * n_users + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * n_users
                <= max_rank + tolerance
            )


def test_approx_heavy_keys_finds_all_heavy_hitters_and_excludes_rare_keys(log):
    rows = collect_sorted_rows(log, "user_id", "item_id", "category_id")
    exact_counts = Counter(key for row in rows for key in zip(sketches.KEY_KINDS, row))
    actual = collect_sorted_rows(sketches.approx_heavy_keys(log.repartition(3)))
    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= 0.002 * len(rows)
    }
    assert heavy_hitters <= {row[:2] for row in actual}
    for kind, key, estimate, total in actual:
        assert total == len(rows)
        assert exact_counts[kind, key] >= 0.001 * total
        assert abs(estimate - exact_counts[kind, key]) <= 0.001 * total
