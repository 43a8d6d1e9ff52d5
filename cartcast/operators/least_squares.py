"""Refit one side of a factor model while holding the other side fixed.

Spark's ALS doesn't support warm starts, so this step is used to fold in new users and update a
saved model. Each ID's normal equations are plain sums, which Spark partially aggregates before the
shuffle, so even an ID with a third of all ratings causes no skew.
"""

import dataclasses
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions import kernels
from cartcast.operators.joins import lookup_join
from cartcast.operators.scoring import FactorModel, join_by_user
from cartcast.schema import USER
from cartcast.settings import DEFAULT_ALS, AlsSettings
from cartcast.workspace import materialize


def fit_users(
    ratings: DataFrame, model: FactorModel, settings: AlsSettings
) -> DataFrame:
    """Fit `features` for the users in `ratings`, holding the product factors fixed."""
    ratings_with_factors = lookup_join(ratings, model.products, [model.product_key])
    return _solve_factors(
        ratings_with_factors, "user_id", model.products, model.rank, settings
    )


def fit_products(
    ratings: DataFrame, model: FactorModel, settings: AlsSettings
) -> DataFrame:
    """Fit `features` for the products in `ratings`, holding the user factors fixed."""
    ratings_with_factors = join_by_user(ratings, model.users, model)
    return _solve_factors(
        ratings_with_factors, model.product_key, model.users, model.rank, settings
    )


def fold_in_users(
    ratings: DataFrame, model: FactorModel, settings: AlsSettings = DEFAULT_ALS
) -> DataFrame:
    """Fit `features` for users missing from the model, using their ratings of known products."""
    new_user_ratings = join_by_user(
        ratings, model.users.select(*USER), model, "left_anti"
    )
    return fit_users(new_user_ratings, model, settings)


def refit_users(
    ratings: DataFrame, model: FactorModel, settings: AlsSettings
) -> FactorModel:
    """Return the model with refitted user factors, materialized to truncate the lineage."""
    user_factors = fit_users(ratings, model, settings).drop("ratings")
    return dataclasses.replace(model, users=materialize(user_factors, "user-features"))


def refit_products(
    ratings: DataFrame, model: FactorModel, settings: AlsSettings
) -> FactorModel:
    """Return the model with refitted product factors. Unrated products keep their factors."""
    fitted = fit_products(ratings, model, settings)
    product_factors = model.product_vectors.join(
        fitted, model.product_key, "left"
    ).select(
        model.product_key, F.coalesce("features", "product_features").alias("features")
    )
    return dataclasses.replace(
        model, products=materialize(product_factors, "product-features")
    )


def _solve_factors(
    ratings_with_factors: DataFrame,
    key: str,
    fixed_factors: DataFrame,
    rank: int,
    settings: AlsSettings,
) -> DataFrame:
    """Return the `features` that minimize Spark's ALS loss and the `ratings` count per `key`.

    Each row of `ratings_with_factors` holds an `affinity` and the fixed side's `features`. The L2
    penalty is the regularization parameter scaled by the number of ratings.
    """
    weight_prefix, target_sql = (
        ("affinity * ", "(1 + affinity)") if settings.implicit else ("", "affinity")
    )
    moment_sql = ", ".join(
        f"sum({target_sql} * features[{row}])" for row in range(rank)
    )
    normal_equations = ratings_with_factors.groupBy(key).agg(
        _gram_matrix(rank, weight_prefix).alias("gram"),
        F.expr(f"array({moment_sql})").alias("moment"),
        F.count("*").alias("ratings"),
    )
    if settings.implicit:
        # Every ID on the fixed side contributes a baseline confidence of 1, rated or not.
        normal_equations = normal_equations.withColumn(
            "unrated", fixed_factors.agg(_gram_matrix(rank)).scalar()
        )
        normal_equations = normal_equations.withColumn(
            "gram", F.zip_with("gram", "unrated", lambda a, b: a + b)
        )
    regularization = settings.regularization

    @F.arrow_udf("array<double>")
    def solve(equations: pa.Array) -> pa.Array:
        matrix = kernels.to_matrix(equations, kernels.equation_width(rank))
        return kernels.to_list_array(kernels.solve_ridge(matrix, rank, regularization))

    features = solve(
        F.concat("gram", "moment", F.array(F.col("ratings").cast("double")))
    )
    return normal_equations.select(key, features.alias("features"), "ratings")


def _gram_matrix(rank: int, weight_prefix: str = "") -> Column:
    """Build an aggregate for the upper triangle of the summed outer products of `features`."""
    upper_indices = combinations_with_replacement(range(rank), 2)
    sums_sql = ", ".join(
        f"sum({weight_prefix}features[{row}] * features[{column}])"
        for row, column in upper_indices
    )
    return F.expr(f"array({sums_sql})")
