"""Recommenders built on a category model and an item model.

Scoring every item for every user is too expensive, so items are recommended in two stages: the
category model selects each user's top categories, and the item model scores only their items.
"""

import dataclasses
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.vectors import dot_sql
from cartcast.operators.activity import buyer_counts
from cartcast.operators.candidates import aggregate_within_catalog
from cartcast.operators.events import distinct_keys, purchases
from cartcast.operators.joins import (
    blocked_cross_join,
    lookup_join,
    materialize_for_size_estimate,
    repartition_for_fanout,
)
from cartcast.operators.ranking import rank_within, top_within
from cartcast.operators.retrieval import best_products
from cartcast.operators.scoring import (
    FactorModel,
    mean_pair_scores,
    mean_scores,
    score_observed,
    score_pairs,
    collect_user_categories,
)
from cartcast.schema import CATEGORY, ITEM, PAIR, USER, USER_CATEGORY
from cartcast.settings import DEFAULT_MEAN_SCORE, LIFT, TOP_CATEGORIES, USER_BATCHES

# Maximum number of categories sent to every task as a single array, along with their features.
MAX_CATEGORIES_IN_ROW = 1 << 16
# Sort key for each `order` option. Sorting ascending puts the highest id or score first.
CATEGORY_PLACES = {
    "id": lambda entry: F.bitwise_not(entry["category_id"]),
    "score": lambda entry: -entry["score"],
}


def rank_categories(scores: DataFrame) -> DataFrame:
    """Add each category's `rank` per user by descending score, breaking ties by ascending id."""
    return rank_within(scores, USER, F.desc("score"), "category_id")


def top_categories(
    log: DataFrame, model: FactorModel, k: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the top `k` categories that each user interacted with, with `score` and `rank`."""
    return rank_categories(score_observed(log, model)).filter(F.col("rank") <= k)


def collect_category_lists(
    scores: DataFrame,
    place: Column | None = None,
    limit: int | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Collect up to `limit` `categories` and their `scores` into arrays for each user.

    Arrays are ordered by the ascending sort key `place`, or by descending score by default.
    `extra_columns` are collected in the same order. Each array has at most one entry per category,
    regardless of how active the user is.
    """
    place = -F.col("score") if place is None else place
    entries = F.collect_list(F.struct(place, "category_id", "score", *extra_columns))
    return _sort_and_slice_entries(
        scores.groupBy(*USER).agg(entries.alias("entries")), limit, extra_columns
    )


def explode_category_lists(
    lists: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode the arrays into one row per user and category, with `score` and `rank`.

    This is the inverse of `collect_category_lists`.
    """
    position = F.col("place")
    return lists.select("*", _explode_categories()).select(
        *USER_CATEGORY,
        *(F.col(name)[position].alias(name) for name in extra_columns),
        F.col("scores")[position].alias("score"),
        (position + 1).alias("rank"),
    )


def expand_categories(user_categories: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each row to every distinct catalog item in its category."""
    catalog_items = distinct_keys(catalog, [*CATEGORY, *ITEM])
    return lookup_join(
        repartition_for_fanout(user_categories, USER), catalog_items, CATEGORY
    )


def exceeds_mean_threshold(lift: float = LIFT) -> Column:
    """Return whether `score` is strictly above `lift` times `mean_score`, which may be negative."""
    return F.col("score") > lift * F.col("mean_score")


def attach_user_mean(scores: DataFrame, user_means: DataFrame) -> DataFrame:
    """Add each user's `mean_score`, dropping users missing from `user_means`."""
    return lookup_join(scores, user_means.select(*USER, "mean_score"), USER)


def build_category_shortlist(
    log: DataFrame,
    category_model: FactorModel,
    item_model: FactorModel,
    k: int = TOP_CATEGORIES,
    *,
    ratings: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Return one row per user with their top `k` `categories` in rank order (stage one).

    The user's item-model features and mean score are attached here to avoid joining the much larger
    candidate set by user. `ratings` optionally holds this log's precomputed category and item
    affinities. They have one row per pair, which avoids deduplicating the log again.
    """
    models = (category_model, item_model)
    pair_dfs = ratings or [distinct_keys(log, model.pair) for model in models]
    category_pairs, item_pairs = (
        df.select(*model.pair) for df, model in zip(pair_dfs, models)
    )
    shortlists = collect_category_lists(
        score_pairs(category_pairs, category_model), limit=k
    ).drop("scores")
    return shortlists.join(
        mean_pair_scores(item_pairs, item_model).drop("scored"), USER
    )


def get_scorable_catalog_items(
    catalog: DataFrame, item_model: FactorModel
) -> DataFrame:
    """Return distinct scorable item-category pairs, with each item's features and categories."""
    items = catalog.groupBy(*ITEM).agg(
        F.collect_set("category_id").alias("listed_under")
    )
    scorable_items = items.join(item_model.product_vectors, ITEM)
    return scorable_items.withColumn("category_id", F.explode("listed_under"))


def score_shortlist(
    users: DataFrame,
    scorable_items: DataFrame,
    item_model: FactorModel,
    extra_columns: Sequence[Column | str] = (),
) -> DataFrame:
    """Compute the `score` of every item in each user's shortlisted categories (stage two).

    An item is scored only under its highest-ranked category, whose position is `category_rank`.
    Each pair therefore appears once, with no shuffle needed to deduplicate. `extra_columns` are
    additional output columns derived from the columns of `users` and `item_id`.
    """
    user_categories = (
        users.select("*", _explode_categories())
        .withColumn("better_categories", F.slice("categories", 1, F.col("place")))
        .withColumn("category_rank", F.col("place") + 1)
        .drop("categories", "place")
    )
    is_duplicate = (F.size("listed_under") > 1) & F.arrays_overlap(
        "listed_under", "better_categories"
    )
    candidates = lookup_join(user_categories, scorable_items, CATEGORY).filter(
        ~is_duplicate
    )
    return candidates.select(
        *PAIR, item_model.score(), "mean_score", "category_rank", *extra_columns
    )


def generate_scored_candidates(
    log: DataFrame,
    catalog: DataFrame,
    category_model: FactorModel,
    item_model: FactorModel,
    k: int = TOP_CATEGORIES,
    bought_in: DataFrame | None = None,
    *,
    ratings: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Run both stages and return the scored candidates without applying a threshold.

    If the event log `bought_in` is given, `bought` flags the pairs purchased in it. Each user's
    purchases are attached to the shortlist as an array bounded by the catalog size, which avoids a
    join on the candidates.
    """
    users = build_category_shortlist(
        log, category_model, item_model, k, ratings=ratings
    )
    flag_columns = []
    if bought_in is not None:
        purchases_by_user = aggregate_within_catalog(
            bought_in, catalog, purchases
        ).groupBy(*USER)
        users = users.join(
            purchases_by_user.agg(F.collect_list(*ITEM).alias("bought_items")),
            USER,
            "left",
        )
        flag_columns = [
            F.array_contains("bought_items", F.col(*ITEM))
            .eqNullSafe(True)
            .alias("bought")
        ]
    scorable_items = materialize_for_size_estimate(
        get_scorable_catalog_items(catalog, item_model), "offers"
    )
    return score_shortlist(
        repartition_for_fanout(users, USER), scorable_items, item_model, flag_columns
    )


def recommend_items(
    log: DataFrame,
    catalog: DataFrame,
    category_model: FactorModel,
    item_model: FactorModel,
    k: int = TOP_CATEGORIES,
    lift: float = LIFT,
    *,
    ratings: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Return catalog items in each user's top `k` categories scoring above `lift` times the mean.

    The mean is over the items the user interacted with. Previously purchased items are included.
    For `ratings`, see `build_category_shortlist`.
    """
    candidates = generate_scored_candidates(
        log, catalog, category_model, item_model, k, ratings=ratings
    )
    return candidates.filter(exceeds_mean_threshold(lift)).drop("category_rank")


def recommend_unbought_items(
    log: DataFrame,
    catalog: DataFrame,
    category_model: FactorModel,
    item_model: FactorModel,
    n: int = 10,
    k: int = TOP_CATEGORIES,
    lift: float = LIFT,
) -> DataFrame:
    """Return each user's top `n` recommendations, excluding items they have already purchased."""
    candidates = generate_scored_candidates(
        log, catalog, category_model, item_model, k, bought_in=log
    )
    unpurchased = candidates.filter(
        exceeds_mean_threshold(lift) & ~F.col("bought")
    ).select(*PAIR, "score")
    return top_within(unpurchased, USER, F.desc("score"), "item_id", k=n)


def user_batch(batches: int = USER_BATCHES) -> Column:
    """Hash each user to a delivery `batch`, stable across runs and balanced regardless of ids."""
    return F.pmod(F.xxhash64("user_id"), F.lit(batches)).cast("int").alias("batch")


def recommend_categories(
    log: DataFrame,
    catalog: DataFrame,
    model: FactorModel,
    limit: int = TOP_CATEGORIES,
    lift: float = LIFT,
    order: Literal["id", "score"] = "id",
) -> DataFrame:
    """List the catalog categories that score above `lift` times each logged user's mean score.

    The mean is over the categories the user interacted with. If more than `limit` categories
    qualify, those with the highest ids are kept, or the highest scores if `order` is "score".

    Categories are scored, filtered and truncated as an array in each user's row, so no scores are
    shuffled. A catalog with too many categories for one row falls back to a blocked cross join.
    """
    if order not in CATEGORY_PLACES:
        raise ValueError(f"order must be 'id' or 'score', not {order!r}")
    sort_key = CATEGORY_PLACES[order]
    categories = model.for_products(catalog).product_vectors
    users = mean_scores(log, model, keep_unscored=True).fillna(
        {"mean_score": DEFAULT_MEAN_SCORE}
    )
    users = repartition_for_fanout(users, USER)
    if categories.count() > MAX_CATEGORIES_IN_ROW:
        scores = (
            blocked_cross_join(users, categories)
            .select("*", model.score())
            .filter(exceeds_mean_threshold(lift))
        )
        return collect_category_lists(
            scores, sort_key(F.struct("category_id", "score")), limit
        )

    category_array = categories.agg(
        F.collect_list(F.struct("category_id", "product_features"))
    ).scalar()
    score_sql = dot_sql("user_features", "c.product_features", model.rank)
    scored_categories = F.expr(
        f"transform(offered, c -> struct(c.category_id, {score_sql} AS score))"
    )
    above_threshold = F.filter(
        scored_categories, lambda entry: entry["score"] > lift * F.col("mean_score")
    )
    entries = F.transform(
        above_threshold,
        lambda entry: F.struct(
            sort_key(entry),
            *(entry[name].alias(name) for name in ("category_id", "score")),
        ),
    )
    # Wrap the entries in a generator so that predicate pushdown can't evaluate them twice.
    user_entries = users.withColumn("offered", category_array).select(
        *USER, F.explode(F.array(entries))
    )
    return _sort_and_slice_entries(
        user_entries.toDF(*USER, "entries").filter(F.size("entries") > 0), limit
    )


def recommend_unseen_categories(
    log: DataFrame, catalog: DataFrame, model: FactorModel, n: int = 10
) -> DataFrame:
    """Return the top `n` catalog categories that each logged user has never interacted with."""
    exclusions = collect_user_categories(log).withColumnRenamed("touched", "excluded")
    retrieval_model = dataclasses.replace(
        model.for_products(catalog), users=model.users.join(exclusions, USER)
    )
    return best_products(retrieval_model, n)


def cold_start_recommendations(
    log: DataFrame, catalog: DataFrame, known_users: DataFrame, n: int = 10
) -> DataFrame:
    """Return the `n` best-selling items across the categories each cold-start user interacted with.

    Cold-start users are those missing from `known_users`. An item in a user's top `n` is also in
    its category's top `n`, so only those items are joined to users.
    """
    popularity_order = [F.desc("buyers"), "item_id"]
    buyers_per_item = aggregate_within_catalog(
        log, catalog, lambda df: buyer_counts(df, "item_id")
    )
    catalog_items = (
        distinct_keys(catalog, [*CATEGORY, *ITEM])
        .join(buyers_per_item, ITEM, "left")
        .fillna(0)
    )
    bestsellers = top_within(catalog_items, CATEGORY, *popularity_order, k=n).drop(
        "rank"
    )
    cold_start_pairs = distinct_keys(log, USER_CATEGORY).join(
        known_users, USER, "left_anti"
    )
    candidates = lookup_join(
        cold_start_pairs,
        materialize_for_size_estimate(bestsellers, "bestsellers"),
        CATEGORY,
    )
    return top_within(
        distinct_keys(candidates, [*PAIR, "buyers"]), USER, *popularity_order, k=n
    )


def blend(cart_pairs: DataFrame, model_pairs: DataFrame) -> DataFrame:
    """Full outer join both predictions, flagging each pair's source in `by_cart` and `by_model`."""
    cart_df = cart_pairs.select(*PAIR, F.lit(True).alias("by_cart"))
    model_df = model_pairs.select(*PAIR, F.lit(True).alias("by_model"))
    return cart_df.join(model_df, PAIR, "full").fillna(False)


def _sort_and_slice_entries(
    users: DataFrame, limit: int | None, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Sort and truncate each user's `entries`, then split their fields into separate arrays."""
    entries = F.sort_array("entries")
    sliced_df = users.withColumn(
        "entries", entries if limit is None else F.slice(entries, 1, limit)
    )
    fields = ["category_id AS categories", "score AS scores", *extra_columns]
    return sliced_df.selectExpr(*USER, *(f"entries.{field}" for field in fields))


def _explode_categories() -> Column:
    """Explode the `categories` array into `category_id` and its 0-based position, `place`."""
    return F.posexplode("categories").alias("place", "category_id")
