"""Warm-start ALS that refits a stored category model to new ratings from its category features.

There are usually few categories, so their features are broadcast and each iteration scans the
ratings once, shuffling only per-category partial sums. Above `MAX_BROADCAST_CATEGORIES`, users and
categories are refitted using joins, with the same result.
"""

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions import kernels
from cartcast.functions.kernels import Factors
from cartcast.operators.joins import lookup_join
from cartcast.operators.least_squares import refit_products, refit_users
from cartcast.operators.scoring import FactorModel
from cartcast.schema import CATEGORY, USER
from cartcast.settings import DEFAULT_ALS, AlsSettings
from cartcast.workspace import materialize

MAX_BROADCAST_CATEGORIES = 20_000


def refine_category_model(
    ratings: DataFrame,
    model: FactorModel,
    settings: AlsSettings = DEFAULT_ALS,
    max_broadcast_categories: int = MAX_BROADCAST_CATEGORIES,
) -> FactorModel:
    """Refit all users and then all categories, `settings.iterations` times, in double precision.

    Ratings for categories missing from the model are ignored, and unrated categories are unchanged.
    """
    ratings = lookup_join(
        ratings, model.products.select(*CATEGORY), CATEGORY, "left_semi"
    )
    if settings.implicit or model.products.count() > max_broadcast_categories:
        return _refine_by_joins(ratings, model, settings)
    return _refine_by_broadcast(ratings, model, settings)


def _refine_by_joins(
    ratings: DataFrame, model: FactorModel, settings: AlsSettings
) -> FactorModel:
    ratings = materialize(ratings, "ratings")
    for _ in range(settings.iterations):
        model = refit_products(ratings, refit_users(ratings, model, settings), settings)
    return model


def _refine_by_broadcast(
    ratings: DataFrame, model: FactorModel, settings: AlsSettings
) -> FactorModel:
    # Each user's array is bounded by the category count, which the caller has already checked.
    entries = F.collect_list(F.struct("category_id", "affinity")).alias("ratings")
    user_ratings = materialize(ratings.groupBy(*USER).agg(entries), "ratings")
    category_factors = Factors.of(
        model.products.toArrow().sort_by("category_id"), model.rank
    )
    for _ in range(settings.iterations):
        previous_factors = category_factors
        category_factors = _update_category_factors(
            user_ratings, previous_factors, settings.regularization
        )

    users = _fit_user_factors(user_ratings, previous_factors, settings.regularization)
    products = ratings.sparkSession.createDataFrame(
        category_factors.to_table("category_id")
    )
    return dataclasses.replace(
        model, users=materialize(users, "user-features"), products=products
    )


def _update_category_factors(
    user_ratings: DataFrame, category_factors: Factors, regularization: float
) -> Factors:
    """Run one ALS iteration and return the updated category factors.

    Each task fits its users and accumulates their terms of the categories' normal equations.
    """
    broadcast_factors = user_ratings.sparkSession.sparkContext.broadcast(
        tuple(category_factors)
    )
    num_categories, rank = category_factors.features.shape
    shape = (num_categories, kernels.equation_width(rank))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fixed_factors = Factors(*broadcast_factors.value)
        sums = np.zeros(shape)
        for batch in batches:
            ratings = kernels.Ratings.of(batch["ratings"], fixed_factors)
            sums += ratings.product_equations(ratings.fit_users(regularization))
        yield pa.record_batch({"cell": np.flatnonzero(sums), "value": sums[sums != 0]})

    sums_by_cell = user_ratings.mapInArrow(
        compute_partial_sums, "cell long, value double"
    ).groupBy("cell")
    flat_indices, values = map(np.asarray, sums_by_cell.sum("value").toArrow().columns)
    broadcast_factors.destroy()

    equations = np.zeros(shape)
    equations.flat[flat_indices] = values
    is_rated = equations[:, -1] > 0
    features = category_factors.features.copy()
    features[is_rated] = kernels.solve_ridge(equations[is_rated], rank, regularization)
    return Factors(category_factors.ids, features)


def _fit_user_factors(
    user_ratings: DataFrame, category_factors: Factors, regularization: float
) -> DataFrame:
    broadcast_factors = user_ratings.sparkSession.sparkContext.broadcast(
        tuple(category_factors)
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratings = kernels.Ratings.of(
                batch["ratings"], Factors(*broadcast_factors.value)
            )
            user_factors = Factors(batch["user_id"], ratings.fit_users(regularization))
            yield from user_factors.to_table("user_id").to_batches()

    return user_ratings.mapInArrow(
        fit_partition, "user_id bigint, features array<double>"
    )
