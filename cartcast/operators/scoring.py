"""Factor models and scoring functions.

A score is the dot product of a user's and a product's feature vectors, where a product is an item
or a category. Ids missing from the model have no score and are dropped.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.vectors import dot
from cartcast.operators.affinity import affinity
from cartcast.operators.candidates import distinct_list_entries
from cartcast.operators.events import distinct_keys
from cartcast.operators.joins import (
    fits_broadcast,
    blocked_cross_join,
    lookup_join,
    lookup_joins,
    semi_join,
    materialize_for_size_estimate,
    repartition_for_fanout,
)
from cartcast.schema import USER
from cartcast.settings import DECAY_TIERS, AlsSettings, DecayTiers


@dataclasses.dataclass(frozen=True)
class FactorModel:
    """User and product feature vectors, either newly trained or loaded from storage.

    Attributes:
        users: `user_id` and `features`, one row per user.
        products: `product_key` and `features`, one row per item or category.
        product_key: "item_id" or "category_id".
        rank: The length of every feature vector.
        settings: The original training settings, if known.
    """

    users: DataFrame
    products: DataFrame
    product_key: str
    rank: int
    settings: AlsSettings | None = None

    @property
    def product(self) -> str:
        """The product type that the model scores: "item" or "category"."""
        return self.product_key.removesuffix("_id")

    @property
    def pair(self) -> list[str]:
        return [*USER, self.product_key]

    @property
    def user_vectors(self) -> DataFrame:
        return self.users.withColumnRenamed("features", "user_features")

    @property
    def product_vectors(self) -> DataFrame:
        return self.products.withColumnRenamed("features", "product_features")

    def score(self) -> Column:
        """Return the `score` column for rows joined to `user_vectors` and `product_vectors`."""
        return dot("user_features", "product_features", self.rank).alias("score")

    def for_users(self, df: DataFrame) -> FactorModel:
        """Return a copy of the model filtered to the users in `df`."""
        users = self.users.join(distinct_keys(df, USER), USER, "left_semi")
        return dataclasses.replace(self, users=users)

    def for_products(self, df: DataFrame) -> FactorModel:
        """Return a copy of the model filtered to the products in `df`, such as the catalog."""
        join_keys = [self.product_key]
        products = self.products.join(
            distinct_keys(df, join_keys), join_keys, "left_semi"
        )
        return dataclasses.replace(
            self, products=materialize_for_size_estimate(products, "product-features")
        )

    def stacked(self) -> DataFrame:
        """Union both tables into one with `side` ("user" or "product"), `id` and `features`."""
        users = self.users.select(F.lit("user"), *USER, "features")
        products = self.products.select(F.lit("product"), self.product_key, "features")
        return users.union(products).toDF("side", "id", "features")

    @classmethod
    def from_stacked(cls, df: DataFrame, product_key: str, rank: int) -> FactorModel:
        """Build a model from the output of `stacked`."""
        is_user = F.col("side") == "user"
        users = df.filter(is_user).select(F.col("id").alias("user_id"), "features")
        products = df.filter(~is_user).select(
            F.col("id").alias(product_key), "features"
        )
        return cls(users, products, product_key, rank)


def join_by_user(
    pairs: DataFrame, users: DataFrame, model: FactorModel, how: str = "inner"
) -> DataFrame:
    """Join distinct user-product pairs to a table of users.

    A user has at most one row per category, so only user-item pairs can be skewed enough to need a
    salted join.
    """
    if model.product == "category":
        return pairs.join(users, USER, how)
    return lookup_join(pairs, users, USER, how)


def score_pairs(
    pairs: DataFrame, model: FactorModel, *, keep_unknown: bool = False
) -> DataFrame:
    """Add a `score` to each row. With `keep_unknown`, unscorable rows are kept with a null."""
    joined = _with_vectors(pairs, model, "left" if keep_unknown else "inner")
    return joined.select(*pairs.columns, model.score())


def score_observed(log: DataFrame, model: FactorModel) -> DataFrame:
    """Score every distinct user-product pair in the log."""
    return score_pairs(distinct_keys(log, model.pair), model)


def score_lists(candidate_lists: DataFrame, model: FactorModel) -> DataFrame:
    """Score every distinct entry in the given candidate lists."""
    return score_pairs(distinct_list_entries(candidate_lists), model)


def score_users(log: DataFrame, model: FactorModel, users: DataFrame) -> DataFrame:
    """Score the observed pairs for only the users in `users`.

    If the user ids are small enough to broadcast, the log is filtered before it is shuffled.
    """
    if fits_broadcast(users.select(*USER)):
        log = semi_join(log, users, USER)
    return score_observed(log, model.for_users(users))


def mean_scores(
    log: DataFrame, model: FactorModel, *, keep_unscored: bool = False
) -> DataFrame:
    """Compute each user's `mean_score` over the products they interacted with.

    The result also has `user_features` and the number of `scored` products. With `keep_unscored`,
    known users who interacted with no known product are kept with a null mean.
    """
    return mean_pair_scores(
        distinct_keys(log, model.pair), model, keep_unscored=keep_unscored
    )


def mean_pair_scores(
    pairs: DataFrame, model: FactorModel, *, keep_unscored: bool = False
) -> DataFrame:
    """Compute `mean_scores` from a log's distinct user-product pairs.

    The mean of dot products equals the dot product with the mean vector, so product features are
    summed per user first. User features are then joined once per user instead of once per pair.
    """
    how = "left" if keep_unscored else "inner"
    pairs_with_features = lookup_join(pairs, model.products, [model.product_key], how)
    sums_sql = ", ".join(f"sum(features[{i}])" for i in range(model.rank))
    feature_sums = pairs_with_features.groupBy(*USER).agg(
        F.count("features").alias("scored"),
        F.expr(f"array({sums_sql})").alias("product_features"),
    )
    return feature_sums.join(model.user_vectors, USER).select(
        *USER,
        "user_features",
        "scored",
        F.try_divide(model.score(), "scored").alias("mean_score"),
    )


def collect_user_categories(log: DataFrame) -> DataFrame:
    """Collect each user's distinct categories into `touched`, bounded by the category count."""
    return log.groupBy(*USER).agg(F.collect_set("category_id").alias("touched"))


def score_all_categories(
    log: DataFrame, catalog: DataFrame, model: FactorModel
) -> DataFrame:
    """Score every logged user against every catalog category; `touched` flags observed pairs."""
    users = repartition_for_fanout(
        collect_user_categories(log).join(model.user_vectors, USER), USER
    )
    return blocked_cross_join(
        users, model.for_products(catalog).product_vectors
    ).select(
        *model.pair,
        model.score(),
        F.array_contains("touched", F.col("category_id")).alias("touched"),
    )


def audit_model(
    log: DataFrame, model: FactorModel, tiers: DecayTiers = DECAY_TIERS
) -> DataFrame:
    """Return one row with the model's coverage of the log's affinities and its `rmse` on them."""
    has_user = F.col("user_features").isNotNull()
    has_product = F.col("product_features").isNotNull()
    return _with_vectors(affinity(log, model.pair, tiers), model, "left").agg(
        F.lit(model.product).alias("model"),
        F.count("*").alias("ratings"),
        F.count_if(~has_user).alias("unknown_user"),
        F.count_if(has_user & ~has_product).alias("unknown_product"),
        F.count_if(has_user & has_product).alias("scored"),
        root_mean_square(model.score() - F.col("affinity")).alias("rmse"),
    )


def root_mean_square(error: Column) -> Column:
    """Return the root mean square of `error` as an aggregate, which is null for empty input."""
    return F.sqrt(F.avg(F.pow(error, 2)))


def _with_vectors(pairs: DataFrame, model: FactorModel, how: str) -> DataFrame:
    product_lookup = (model.product_vectors, [model.product_key])
    if model.product == "category":
        return join_by_user(
            lookup_joins(pairs, [product_lookup], how), model.user_vectors, model, how
        )
    return lookup_joins(pairs, [product_lookup, (model.user_vectors, USER)], how)
