"""Evaluate predicted (user, item) pairs against actual purchases.

Metrics are computed over the full sets of pairs, not averaged per user: `predicted` and `truth` are
the sizes of the two sets and `hits` is the size of their intersection.
"""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.behaviors import is_behavior
from cartcast.functions.ratios import f1, precision, recall
from cartcast.operators.affinity import catalog_affinity, top_items_by_affinity
from cartcast.operators.candidates import distinct_list_entries, union_pairs
from cartcast.operators.events import (
    filter_before,
    distinct_keys,
    purchases,
    filter_since,
)
from cartcast.operators.recommend import (
    exceeds_mean_threshold,
    generate_scored_candidates,
)
from cartcast.operators.scoring import FactorModel
from cartcast.operators.windows import sum_counts_by_group
from cartcast.schema import BUY, PAIR
from cartcast.settings import DECAY_TIERS, LAST_DAY, DecayTiers


def holdout_purchases(log: DataFrame, day: date = LAST_DAY) -> DataFrame:
    """Return the ground truth: the distinct pairs purchased on or after `day`."""
    return purchases(filter_since(log, day))


def mark_bought(pairs: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Add a `bought` flag for pairs present in `ground_truth`, whose pairs must be distinct."""
    joined = pairs.join(
        ground_truth.select(*PAIR, F.lit(True).alias("bought")), PAIR, "left"
    )
    return joined.select(*pairs.columns, F.col("bought").isNotNull().alias("bought"))


def count_hits(
    predictions: DataFrame, ground_truth: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count `predicted` and `hits` per group of distinct predicted pairs."""
    return _count_marked_pairs(mark_bought(predictions, ground_truth), group_cols)


def with_metrics(counts: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Add the ground truth size, precision and recall to the `predicted` and `hits` counts."""
    truth_count = ground_truth.select(F.count("*")).scalar()
    return counts.withColumn("truth", truth_count).select("*", precision(), recall())


def candidate_hits(
    candidates: DataFrame, log: DataFrame, day: date = LAST_DAY
) -> DataFrame:
    """Return the candidate pairs purchased on or after `day`, with their `first_buy_time`."""
    purchase_events = filter_since(log, day).filter(is_behavior(BUY))
    first_purchases = purchase_events.groupBy(*PAIR).agg(
        F.min("event_time").alias("first_buy_time")
    )
    return first_purchases.join(union_pairs(candidates), PAIR, "left_semi")


def precision_recall(candidate_lists: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per submitted list, including lists with no valid entries."""
    counts = count_hits(
        distinct_list_entries(candidate_lists), ground_truth, ["list_name"]
    )
    all_list_counts = sum_counts_by_group(
        distinct_keys(candidate_lists, ["list_name"]), counts
    )
    return with_metrics(all_list_counts, ground_truth).select("*", f1())


def backtest_affinity_ranking(
    log: DataFrame,
    catalog: DataFrame,
    day: date = LAST_DAY,
    cutoffs: Sequence[int] = (1, 3, 5, 10),
    tiers: DecayTiers = DECAY_TIERS,
) -> DataFrame:
    """Evaluate each user's top `k` catalog items by affinity before `day` against the holdout."""
    ranked = top_items_by_affinity(
        catalog_affinity(filter_before(log, day), catalog, tiers), max(cutoffs)
    )
    settings = [({"k": k}, F.col("rank") <= k) for k in cutoffs]
    ground_truth = holdout_purchases(log, day)
    return _evaluate_settings(mark_bought(ranked, ground_truth), ground_truth, settings)


def sweep_recommender_settings(
    log: DataFrame,
    catalog: DataFrame,
    category_model: FactorModel,
    item_model: FactorModel,
    day: date = LAST_DAY,
    category_counts: Sequence[int] = (5, 20, 100),
    lift_percents: Sequence[int] = (110, 120, 150),
) -> DataFrame:
    """Backtest the two-stage recommender for every category count and threshold.

    Candidates are scored once for the least restrictive setting, and each setting is applied as a
    filter. They are counted in the tasks that score them and are never shuffled.
    """
    inputs = (filter_before(log, day), catalog, category_model, item_model)
    candidates = generate_scored_candidates(
        *inputs, max(category_counts), bought_in=filter_since(log, day)
    )
    lifts = [percent / 100 for percent in lift_percents]
    # The minimum threshold comes from the smallest lift, or the largest if the mean is negative.
    min_threshold = F.least(
        min(lifts) * F.col("mean_score"), max(lifts) * F.col("mean_score")
    )
    eligible_candidates = candidates.filter(F.col("score") > min_threshold)
    settings = [
        (
            {"k": k, "lift_percent": percent},
            (F.col("category_rank") <= k) & exceeds_mean_threshold(lift),
        )
        for k, (percent, lift) in product(category_counts, zip(lift_percents, lifts))
    ]
    return _evaluate_settings(
        eligible_candidates, holdout_purchases(log, day), settings
    )


def _count_marked_pairs(pairs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    count_exprs = F.count("*").alias("predicted"), F.count_if("bought").alias("hits")
    return pairs.groupBy(*group_cols).agg(*count_exprs)


def _evaluate_settings(
    pairs: DataFrame,
    ground_truth: DataFrame,
    settings: Sequence[tuple[dict[str, int], Column]],
) -> DataFrame:
    """Return one metrics row per (parameters, predicate) setting. `pairs` must have `bought`."""
    predicates = {
        f"chosen_{index}": predicate for index, (_, predicate) in enumerate(settings)
    }
    counts_by_flags = _count_marked_pairs(
        pairs.withColumns(predicates), list(predicates)
    )

    def sum_if(count_col: str, flag_col: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col(flag_col), F.col(count_col))), F.lit(0)
        ).alias(count_col)

    result_structs = [
        F.struct(
            *(F.lit(value).alias(name) for name, value in params.items()),
            sum_if("predicted", flag_col),
            sum_if("hits", flag_col),
        )
        for flag_col, (params, _) in zip(predicates, settings)
    ]
    counts = counts_by_flags.agg(F.array(*result_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )
    return with_metrics(counts, ground_truth)
