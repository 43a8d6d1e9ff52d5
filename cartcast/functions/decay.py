"""Time-decayed action weights: the behavior code, discounted by age."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartcast.functions.dates import event_date
from cartcast.settings import DECAY_TIERS, DecayTiers


def decay_rate(day: Column, tiers: DecayTiers = DECAY_TIERS) -> Column:
    """Return the rate of the earliest tier that includes `day`, or 1 after the last tier."""
    rate = F.lit(1.0)
    for last_day, tier_rate in sorted(tiers, reverse=True):
        rate = F.when(day <= F.lit(last_day), float(tier_rate)).otherwise(rate)
    return rate


def squared_weight(tiers: DecayTiers = DECAY_TIERS) -> Column:
    """Return (behavior x rate) squared, a row's affinity contribution before the square root."""
    weight = F.col("behavior") * decay_rate(event_date(), tiers)
    return weight * weight
