"""Test each built-in query against its reference SQL."""

import pytest

from cartcast.plans import all_queries, recommendations
from cartcast.plans.recommendations_sql import TEXT_RESULT_LINES
from tests.support import (
    assert_matches_sql,
    physical_plan,
    get_reference_sql,
    written_plans,
)

QUERIES_WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if get_reference_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, small_sample, query):
    assert_matches_sql(
        query(spark, small_sample.folder), get_reference_sql(query), small_sample.folder
    )


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_shuffle_joins(spark, awkward, query):
    with written_plans() as plans:
        result_df = query(spark, awkward.folder)
    plan = "".join([*plans, physical_plan(result_df)])
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
    assert_matches_sql(result_df, get_reference_sql(query), awkward.folder)


@pytest.mark.parametrize(
    "name",
    [
        "category_preferences",
        "learn_purchase_probability",
        "refine_category_model",
        "recommend_items_batched",
        "top_catalog_items",
        "recommend_also_bought",
        "similar_catalog_items",
        "export_backtest_sets",
        "export_text_results",
        "select_cart_windows",
        "pair_window_counts",
        "union_candidates",
        "stream_cart_outcomes",
        "stream_item_features",
    ],
)
def test_empty_input_returns_empty_result(spark, empty, name):
    assert all_queries()[name](spark, empty.folder).isEmpty()


def test_export_matches_sql_and_assigns_one_batch_per_user(spark, awkward):
    lines_df = recommendations.export_text_results(spark, awkward.folder)
    assert_matches_sql(lines_df.drop("batch"), TEXT_RESULT_LINES, awkward.folder)
    batch_by_user = {}
    for output, batch, line in lines_df.collect():
        if output == "batches":
            assert (
                batch in range(50)
                and batch_by_user.setdefault(line.split(",")[0], batch) == batch
            )
        else:
            assert batch is None
