import numpy as np
import pytest
from cartcast.plans.training import learn_purchase_probability
from cartcast.settings import LAST_DAY, TARGET_DAY
from tests.support import assert_same_rows, collect_sorted_rows, run_duckdb_query

EXAMPLES_SQL = """
SELECT DISTINCT user_id, item_id, (user_id, item_id) IN (
    SELECT (user_id, item_id) FROM (FROM behavior_log UNION ALL BY NAME FROM behavior_delta)
    WHERE behavior = 4 AND event_time::DATE = '2014-12-19')
FROM behavior_log SEMI JOIN item_catalog USING (item_id) WHERE event_time < '2014-12-19'
"""


def test_probabilities_rank_next_day_purchases_above_non_purchases(spark, sample):
    rows = collect_sorted_rows(learn_purchase_probability(spark, sample.folder))
    labelled_pairs = [(user, item, label) for user, item, _, label in rows]
    assert_same_rows(labelled_pairs, run_duckdb_query(EXAMPLES_SQL, sample.folder))
    positive_probs = np.array([probability for *_, probability, label in rows if label])
    negative_probs = np.array(
        [probability for *_, probability, label in rows if not label]
    )
    assert all(
        0 <= probability <= 1 for probability in [*positive_probs, *negative_probs]
    )
    assert np.mean(positive_probs[:, None] > negative_probs) >= 0.75


def test_every_observed_catalog_pair_has_probability_and_label(spark, awkward):
    result_df = learn_purchase_probability(spark, awkward.folder)
    labelled_pairs = collect_sorted_rows(
        result_df.filter("probability BETWEEN 0 AND 1").drop("probability")
    )
    assert_same_rows(labelled_pairs, run_duckdb_query(EXAMPLES_SQL, awkward.folder))
