"""Test batch job output on disk, including after an interrupted run."""

import dataclasses
from collections import Counter
from cartcast.operators.recommend import user_batch
from cartcast.plans.ingestion_sql import MERGE_CATALOG_EXPORT, READ_BEHAVIOR_LOG
from cartcast.plans.recommendations import recommend_items_batched
from cartcast.plans.recommendations_sql import RECOMMEND_ITEMS
from cartcast.schema import ITEM_CATALOG
from cartcast.sources.results import read_result
from cartcast.sources.tables import Table
from tests.support import assert_matches_sql, list_data_files, collect_sorted_rows


def list_partition_folders(path):
    return sorted(str(file.parent.relative_to(path)) for file in list_data_files(path))


def test_batches_partition_recommendations_by_user(spark, sample):
    batched_df = recommend_items_batched(spark, sample.folder)
    assert_matches_sql(batched_df.drop("batch"), RECOMMEND_ITEMS, sample.folder)
    batch_assignments = set(collect_sorted_rows(batched_df, "user_id", "batch"))
    assert len(batch_assignments) == len(dict(batch_assignments))
    assert {batch for _, batch in batch_assignments} <= set(range(50))


def test_batches_are_balanced_for_evenly_spaced_user_ids(spark):
    users_df = spark.range(0, 50 * 20_000, 50).toDF("user_id")
    batch_sizes = Counter(collect_sorted_rows(users_df.select(user_batch())))
    assert len(batch_sizes) == 50 and max(batch_sizes.values()) < 1.5 * min(
        batch_sizes.values()
    )
