"""Hyperparameter tuning for the category model with a time-based train/test split."""

import dataclasses
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cartcast.operators.affinity import user_category_affinity
from cartcast.operators.events import filter_before, filter_since
from cartcast.operators.scoring import root_mean_square, score_pairs
from cartcast.operators.training import TrainingSet
from cartcast.schema import USER_CATEGORY
from cartcast.session import run_concurrently, create_local_df
from cartcast.settings import DECAY_TIERS, DEFAULT_ALS, AlsSettings, DecayTiers
from cartcast.workspace import materialize

TRIAL_SCHEMA = pa.schema(
    {
        "rank": pa.int32(),
        "regularization": pa.float64(),
        **dict.fromkeys(["train_ratings", "test_ratings"], pa.int64()),
        **dict.fromkeys(["baseline_rmse", "train_rmse", "test_rmse"], pa.float64()),
        "best": pa.bool_(),
    }
)


def tune_category_model(
    log: DataFrame,
    split_day: date,
    ranks: Sequence[int] = (5, 10),
    regularizations: Sequence[float] = (0.01, 0.1, 1.0),
    tiers: DecayTiers = DECAY_TIERS,
) -> DataFrame:
    """Run a grid search and return the metrics of each trial; `best` marks the lowest test RMSE.

    Models are trained on the rows before `split_day` and tested on the user-category pairs that
    first appear later, excluding cold-start users and categories. `baseline_rmse` is the test RMSE
    of always predicting the training mean.
    """
    training = TrainingSet.of(
        user_category_affinity(filter_before(log, split_day), tiers), "category_id"
    )
    holdout = user_category_affinity(filter_since(log, split_day), tiers)
    unseen = materialize(
        holdout.join(training.ratings, USER_CATEGORY, "left_anti"), "test-ratings"
    )

    grid = list(product(sorted(ranks), sorted(map(float, regularizations))))
    trials = [
        dataclasses.replace(DEFAULT_ALS, rank=rank, regularization=reg)
        for rank, reg in grid
    ]
    fit_tasks = (
        partial(_fit_and_evaluate, training, unseen, settings) for settings in trials
    )
    metrics = run_concurrently(log.sparkSession, *fit_tasks)

    scores = [
        (m.test_rmse, params)
        for params, m in zip(grid, metrics)
        if m.test_rmse is not None
    ]
    _, best_params = min(scores, default=(None, None))
    rows = [(*params, *m, params == best_params) for params, m in zip(grid, metrics)]
    return create_local_df(log.sparkSession, rows, TRIAL_SCHEMA)


def _fit_and_evaluate(
    training: TrainingSet, unseen: DataFrame, settings: AlsSettings
) -> Row:
    """Fit one model and return its metrics. Scoring drops test pairs with a cold-start id."""
    ratings = training.ratings.withColumn("is_test", F.lit(False))
    ratings = ratings.unionByName(unseen.withColumn("is_test", F.lit(True)))
    train_mean = training.ratings.agg(F.avg("affinity")).scalar()
    scored = score_pairs(ratings, training.fit(settings)).withColumn("mean", train_mean)
    is_test = F.col("is_test")
    residual = F.col("score") - F.col("affinity")
    return scored.agg(
        F.count_if(~is_test).alias("train_ratings"),
        F.count_if(is_test).alias("test_ratings"),
        root_mean_square(F.when(is_test, F.col("mean") - F.col("affinity"))).alias(
            "baseline_rmse"
        ),
        root_mean_square(F.when(~is_test, residual)).alias("train_rmse"),
        root_mean_square(F.when(is_test, residual)).alias("test_rmse"),
    ).first()
