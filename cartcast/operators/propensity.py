"""Propensity model that predicts the probability of a user buying an item on the next day."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.functions.behaviors import count_behaviors, behavior_event_time
from cartcast.functions.dates import hours_between, midnight
from cartcast.functions.features import total_actions
from cartcast.operators.activity import COUNT_COLUMNS, roll_up_counts
from cartcast.operators.candidates import restrict_to_catalog
from cartcast.operators.carts import is_in_cart
from cartcast.operators.evaluation import mark_bought
from cartcast.operators.events import filter_before, filter_on_days, purchases
from cartcast.operators.examples import attach_features
from cartcast.operators.joins import (
    materialize_for_reuse,
    materialize_for_size_estimate,
)
from cartcast.schema import BUY, CART, ITEM, PAIR, USER
from cartcast.workspace import materialize

# Half-lives, in hours, of the exponentially decayed recency features.
HALF_LIVES = (6, 24, 96)
REGULARIZATION = 0.01
# Every iteration is a pass over the examples; a tighter tolerance doesn't improve the ranking.
TOLERANCE = 1e-3


def build_pair_features(log: DataFrame, catalog: DataFrame, day: date) -> DataFrame:
    """Build features for observed pairs of users and catalog items from events before `day`."""
    histories = materialize_for_reuse(
        _aggregate_pair_histories(filter_before(log, day)), "pair-histories"
    )
    catalog_histories = materialize_for_reuse(
        restrict_to_catalog(histories, catalog), "pair-histories"
    )
    features = catalog_histories.withColumn("now", midnight(day)).select(
        *PAIR, *_pair_feature_columns()
    )
    return attach_features(
        features,
        _compute_activity_features(histories, USER),
        materialize_for_size_estimate(
            _compute_activity_features(catalog_histories, ITEM), "habits"
        ),
    )


def train_purchase_model(
    log: DataFrame, catalog: DataFrame, day: date
) -> PipelineModel:
    """Fit a logistic regression on pairs seen before `day`, labeled by purchases on that day."""
    features = build_pair_features(log, catalog, day)
    examples = mark_bought(features, purchases(filter_on_days(log, [day])))
    examples = materialize(
        examples.withColumn("label", F.col("bought").cast("double")), "examples"
    )
    feature_names = features.drop(*PAIR).columns
    if examples.isEmpty():
        # Spark can't fit on empty data. One all-zero row models a day with no purchases.
        zero_columns = dict.fromkeys([*feature_names, "label"], F.lit(0.0))
        examples = log.sparkSession.range(1).withColumns(zero_columns)
    stages = [
        VectorAssembler(inputCols=feature_names, outputCol="features"),
        LogisticRegression(family="binomial", regParam=REGULARIZATION, tol=TOLERANCE),
    ]
    return Pipeline(stages=stages).fit(examples)


def predict_purchase_probabilities(
    model: PipelineModel, log: DataFrame, catalog: DataFrame, day: date
) -> DataFrame:
    """Predict the `probability` of a purchase on `day` for each catalog pair seen before it."""
    predictions = model.transform(build_pair_features(log, catalog, day))
    return predictions.select(
        *PAIR, vector_to_array(F.col("probability"))[1].alias("probability")
    )


def _aggregate_pair_histories(log: DataFrame) -> DataFrame:
    return log.groupBy(*PAIR).agg(
        *count_behaviors(),
        F.max("event_time").alias("last_time"),
        F.max(behavior_event_time(CART)).alias("last_cart_time"),
        F.max(behavior_event_time(BUY)).alias("last_buy_time"),
    )


def _pair_feature_columns() -> list[Column]:
    features = [
        F.log1p(count_column).alias(f"log_{count_column}")
        for count_column in COUNT_COLUMNS
    ]
    features.append(is_in_cart().cast("double").alias("in_cart"))
    for half_life in HALF_LIVES:
        cart_recency = F.when(
            is_in_cart(), _recency_decay("last_cart_time", half_life)
        ).otherwise(0.0)
        features += [
            _recency_decay("last_time", half_life).alias(f"touched_{half_life}h"),
            cart_recency.alias(f"carted_{half_life}h"),
            _recency_decay("last_buy_time", half_life).alias(f"bought_{half_life}h"),
        ]
    return features


def _compute_activity_features(histories: DataFrame, keys: list[str]) -> DataFrame:
    """Compute event volume and conversion rates per user or item.

    Adding 1 to the denominator smooths rates based on very few events.
    """
    return roll_up_counts(histories, keys).select(
        *keys,
        F.log1p(total_actions()).alias("log_events"),
        (F.col("n_buy") / (total_actions() + 1)).alias("buy_share"),
        (F.col("n_cart") / (total_actions() + 1)).alias("cart_share"),
    )


def _recency_decay(time_column: str, half_life: int) -> Column:
    """Return a weight that decays exponentially from 1 with event age, or 0 for a null time."""
    return F.coalesce(
        F.pow(0.5, hours_between(time_column, "now") / half_life), F.lit(0.0)
    )
