"""Build modeling tables that combine pair, user and item features into one row per pair."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions import features as feature
from cartcast.functions.behaviors import sum_columns
from cartcast.functions.dates import event_date
from cartcast.functions.decay import squared_weight
from cartcast.operators.activity import (
    COUNT_COLUMNS,
    binarize_counts,
    hourly_counts,
    roll_up_counts,
    user_totals,
)
from cartcast.operators.affinity import user_category_affinity
from cartcast.operators.candidates import aggregate_within_catalog
from cartcast.operators.evaluation import mark_bought
from cartcast.operators.events import filter_before, distinct_keys, filter_since
from cartcast.operators.features import (
    item_table,
    pair_feature_columns,
    pair_summary,
    user_table,
)
from cartcast.operators.joins import materialize_for_reuse, lookup_joins
from cartcast.operators.scoring import FactorModel, score_pairs
from cartcast.schema import CATEGORY, ITEM, PAIR, USER
from cartcast.settings import (
    DECAY_TIERS,
    DEFAULT_FEATURES,
    LAST_DAY,
    DecayTiers,
    FeatureOptions,
)


def prefix_features(df: DataFrame, side: str) -> DataFrame:
    """Prefix every feature column with `side`, either "user" or "item"."""
    feature_cols = [column for column in df.columns if column != f"{side}_id"]
    return df.withColumnsRenamed(
        {column: f"{side}_{column}" for column in feature_cols}
    )


def attach_features(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Join the prefixed user and item features to each pair."""
    return lookup_joins(
        pairs,
        [
            (prefix_features(users, "user"), USER),
            (prefix_features(items, "item"), ITEM),
        ],
    )


def holdout_feature_table(
    log: DataFrame, catalog: DataFrame, day: date = LAST_DAY
) -> DataFrame:
    """Build core features and a `bought` label for the catalog pairs seen before `day`.

    Rows on or after `day` are used only for the label.
    """
    hourly = materialize_for_reuse(hourly_counts(log), "hourly-counts")
    history = filter_before(hourly, day)
    days_since_last = F.datediff(F.lit(day), F.max(event_date())).alias(
        "days_since_last"
    )
    pairs = aggregate_within_catalog(
        history,
        catalog,
        lambda df: df.groupBy(*PAIR).agg(*sum_columns(*COUNT_COLUMNS), days_since_last),
    )
    ground_truth = distinct_keys(
        filter_since(hourly, day).filter(F.col("n_buy") > 0), PAIR
    )
    activity_cols = [feature.total_actions().alias("events"), feature.buy_rate()]
    entity_features = (
        roll_up_counts(binarize_counts(history), key).select(*key, *activity_cols)
        for key in (USER, ITEM)
    )
    examples = attach_features(mark_bought(pairs, ground_truth), *entity_features)
    return examples.select(*examples.drop("bought").columns, "bought")


def wide_feature_table(
    log: DataFrame,
    category_model: FactorModel,
    item_model: FactorModel,
    options: FeatureOptions = DEFAULT_FEATURES,
    tiers: DecayTiers = DECAY_TIERS,
) -> DataFrame:
    """Build all pair, user and item features, affinities and model scores for each logged pair.

    A pair's `category_id` is its most recently logged one. A score is null if either ID is unknown
    to its model. User-level and item-level data are each combined first, so pairs are joined to each
    only once. This includes a user's categories, stored as a map with at most one entry per
    category. The log is scanned twice: once for the pairs and once for the category affinities.
    """
    weight_agg = F.sum(squared_weight(tiers)).alias("squared_weight")
    category_agg = F.max("category_id").alias("hour_category")
    hourly = materialize_for_reuse(
        hourly_counts(log, weight_agg, category_agg), "hourly-counts"
    )
    pairs = pair_summary(
        hourly,
        options.slot,
        latest=F.max(F.struct("event_time", "hour_category")),
        pair_weight=F.sum("squared_weight"),
    )
    pairs = pairs.withColumn("category_id", F.col("latest.hour_category")).drop(
        "latest"
    )

    user_features = prefix_features(user_table(hourly, options), "user")
    item_features = prefix_features(item_table(hourly, options), "item")
    user_categories = _build_user_category_map(log, category_model, tiers)
    users = user_features.join(user_totals(hourly), USER).join(user_categories, USER)
    lookups = [
        (item_features.join(item_model.product_vectors, ITEM, "left"), ITEM),
        (users.join(item_model.user_vectors, USER, "left"), USER),
    ]
    category_entry = F.col("categories")[F.col("category_id")]
    return lookup_joins(pairs.dropna(subset=CATEGORY), lookups).select(
        *PAIR,
        *pair_feature_columns(options),
        *CATEGORY,
        F.sqrt("pair_weight").alias("item_affinity"),
        category_entry["affinity"].alias("category_affinity"),
        category_entry["score"].alias("category_score"),
        *user_features.drop(*USER).columns,
        *item_features.drop(*ITEM).columns,
        item_model.score().alias("item_score"),
    )


def _build_user_category_map(
    log: DataFrame, model: FactorModel, tiers: DecayTiers
) -> DataFrame:
    """Build a per-user `categories` map from each observed category to `affinity` and `score`."""
    affinities = user_category_affinity(log.dropna(subset=CATEGORY), tiers)
    entries = F.collect_list(F.struct("category_id", F.struct("affinity", "score")))
    scored = score_pairs(affinities, model, keep_unknown=True)
    return scored.groupBy(*USER).agg(F.map_from_entries(entries).alias("categories"))
