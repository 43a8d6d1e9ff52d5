"""Affinity scores that measure a user's interest in an item or category.

Affinity is the Euclidean norm of the user's action weights, so one purchase outweighs many views.
Rows are not deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.dates import day_offset, event_date
from cartcast.functions.decay import decay_rate, squared_weight
from cartcast.operators.candidates import aggregate_within_catalog
from cartcast.operators.joins import lookup_join
from cartcast.operators.ranking import top_within
from cartcast.schema import EVENT, PAIR, USER, USER_CATEGORY
from cartcast.settings import DECAY_TIERS, DecayTiers

# Round affinities to this many decimals so floating-point summation order can't affect ranks.
RANKING_PLACES = 6


def weighted_events(log: DataFrame, tiers: DecayTiers = DECAY_TIERS) -> DataFrame:
    """Return each event with its weight and intermediate decay values, to explain an affinity."""
    return log.select(
        *EVENT,
        event_date().alias("event_date"),
        day_offset().alias("day_offset"),
        decay_rate(event_date(), tiers).alias("decay_rate"),
        squared_weight(tiers).alias("squared_weight"),
    )


def squared_weights(
    log: DataFrame, keys: Sequence[str], tiers: DecayTiers = DECAY_TIERS
) -> DataFrame:
    """Sum `squared_weight` per key. This is the squared affinity, which is additive across logs."""
    return log.groupBy(*keys).agg(F.sum(squared_weight(tiers)).alias("squared_weight"))


def affinity(
    log: DataFrame, keys: Sequence[str], tiers: DecayTiers = DECAY_TIERS
) -> DataFrame:
    """Compute the time-decayed `affinity` per key."""
    sums = squared_weights(log, keys, tiers)
    return sums.select(*keys, F.sqrt("squared_weight").alias("affinity"))


def user_item_affinity(log: DataFrame, tiers: DecayTiers = DECAY_TIERS) -> DataFrame:
    """Compute affinity per user and item."""
    return affinity(log, PAIR, tiers)


def user_category_affinity(
    log: DataFrame, tiers: DecayTiers = DECAY_TIERS
) -> DataFrame:
    """Compute affinity per user and category, using the category logged on each row."""
    return affinity(log, USER_CATEGORY, tiers)


def catalog_affinity(
    log: DataFrame, catalog: DataFrame, tiers: DecayTiers = DECAY_TIERS
) -> DataFrame:
    """Compute affinity per user and catalog item."""
    return aggregate_within_catalog(
        log, catalog, lambda df: user_item_affinity(df, tiers)
    )


def affinity_within_categories(
    log: DataFrame, user_categories: DataFrame, tiers: DecayTiers = DECAY_TIERS
) -> DataFrame:
    """Compute user-item affinity using only rows whose (user, category) is in `user_categories`."""
    sums = squared_weights(log, [*USER_CATEGORY, "item_id"], tiers)
    user_categories = user_categories.select(*USER_CATEGORY)
    matched = lookup_join(sums, user_categories, USER_CATEGORY, "left_semi")
    return matched.groupBy(*PAIR).agg(F.sqrt(F.sum("squared_weight")).alias("affinity"))


def top_items_by_affinity(affinities: DataFrame, k: int) -> DataFrame:
    """Return each user's top `k` items ranked by affinity, breaking ties by lowest `item_id`."""
    affinity_desc = F.round("affinity", RANKING_PLACES).desc()
    return top_within(affinities, USER, affinity_desc, "item_id", k=k)
